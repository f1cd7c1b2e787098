"""Vector codes against a search of all entries, in plain integers."""

import hashlib
import math

import numpy as np
import pytest

from cardlake.llm.vector_codes import EntryTree, encode_vectors, fit_codebooks, squared_distances


@pytest.mark.parametrize("scale", [3, 2000, 1 << 24])
def test_tree_finds_the_first_nearest_entry(scale):
    rng = np.random.default_rng(scale)
    for n in (1, 16, 33, 256):
        # Small integers give many ties and equal entries.
        entries = rng.integers(-scale, scale, (n, 5))
        queries = np.concatenate([rng.integers(-scale, scale, (3000, 5)), entries])
        number, square = EntryTree(entries).nearest(queries)
        every = ((queries[:, None] - entries) ** 2).sum(axis=2)
        assert (number == every.argmin(axis=1)).all() and (square == every.min(axis=1)).all()
        assert (squared_distances(queries, entries) == every).all()


def plain_codes(vectors, parts, n_entries, rounds):
    """Rows of (code, error) and the digest of the codebooks, from rows of floats."""
    rows = [[math.floor(1024 * x) for x in v] for v in vectors]
    width = len(rows[0]) // parts
    codes, errors, listed = [[] for _ in rows], [0] * len(rows), []
    for p in range(parts):
        own = [r[p * width:(p + 1) * width] for r in rows]
        book = own[:n_entries]

        def assign():
            return [min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book)) for x in own]

        for _ in range(rounds):
            members = [[] for _ in book]
            for x, (_, i) in zip(own, assign()):
                members[i].append(x)
            book = [[sum(c) // len(m) for c in zip(*m)] if m else e for m, e in zip(members, book)]
        for k, (square, i) in enumerate(assign()):
            codes[k].append(i)
            errors[k] += square
        listed += [str(x) for e in book for x in e]
    return list(zip(map(bytes, codes), errors)), hashlib.sha256(",".join(listed).encode()).hexdigest()


def test_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(5)
    good = [[float(x) for x in rng.normal(0, 0.3, 8).round(2)] for _ in range(160)]
    good[7] = good[3]
    odd = [None, [], [0.1] * 7, [0.1] * 7 + [None], [0.1] * 7 + [float("nan")], [0.1] * 7 + [float("-inf")]]
    rows = [(i, v, "kept") for i, v in enumerate(good)] + [(500 + i, v, "kept") for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, compressed string").repartition(5)
    codebooks = fit_codebooks(vectors, parts=4, entries=40, rounds=3)
    coded, name = encode_vectors(vectors, codebooks)
    found = {r.vec_id: (bytes(r[name].code), r[name].error, r.compressed) for r in coded.collect()}
    expected, digest = plain_codes(good, 4, 40, 3)
    assert found == {i: (*e, "kept") for i, e in enumerate(expected)}
    assert codebooks.sha256() == digest


def test_few_and_extreme_vectors(spark):
    schema = "vec_id bigint, embedding array<double>"
    none = spark.createDataFrame([], schema)
    assert encode_vectors(none, fit_codebooks(none))[0].collect() == []
    rows = [(None, [1.0, 2.0, 3.0, 4.0, 5.0]), (1, [1e300, -1e300, 0.0, 1e9, 1.0]), (1, [0.0] * 5), (1, [0.0] * 5)]
    few = spark.createDataFrame(rows, schema)
    coded, name = encode_vectors(few, fit_codebooks(few))
    assert [r[name].error for r in coded.collect()] == [0, 0, 0, 0]
