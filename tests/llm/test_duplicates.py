"""Near duplicates: vectors, documents and lines against brute-force versions."""

import re

import numpy as np
import pytest

from cardlake.llm import shingle_join, vector_links
from cardlake.llm.blocks import local_components
from cardlake.llm.line_dedup import TOKEN_PARTS, WORD_GROUPS, earlier_pairs, line_prefixes, remove_repeated_lines, token_places, word_levels
from cardlake.llm.shingle_join import SignatureTree, document_groups, keep_one_of_each_group
from cardlake.llm.vector_links import link_vectors

WORD = r"[^\x20\x09-\x0D]+"


def groups_of(n, linked):
    parent = list(range(n))

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in range(n):
        for j in range(i):
            if linked(i, j):
                parent[max(top(i), top(j))] = min(top(i), top(j))
    return [top(i) for i in range(n)]


def test_local_components():
    rng = np.random.default_rng(1)
    for n in (1, 5, 40):
        a, b = rng.integers(0, n, (2, n // 2 + 1))
        links = {*zip(a.tolist(), b.tolist()), *zip(b.tolist(), a.tolist())}
        assert local_components(n, a, b).tolist() == groups_of(n, lambda i, j: (i, j) in links)
    chain = np.arange(999)
    assert set(local_components(1000, chain, chain + 1).tolist()) == {0}


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    near = base[rng.integers(0, 40, 160)] + rng.normal(scale=0.12, size=(160, 16))
    vectors = [(i, v.astype(np.float32).tolist(), int(rng.integers(0, 2))) for i, v in enumerate(np.concatenate([base, near, base[:5]]))]
    n = len(vectors)
    odd = [(n, None, 1), (n + 1, [0.0] * 16, 1), (n + 2, [None] + [1.0] * 15, 1), (n + 3, [float("nan")] * 16, 1), (n + 4, vectors[0][1], None), (n + 5, [1.0, 2.0], 1), (None, vectors[1][1], vectors[1][2]), (n + 6, [], 1)]
    rows = spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<float>, label int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(rows, 0.93).collect()}
    everything = vectors + odd[-2:-1]
    x = np.array([v for _, v, _ in everything], dtype=np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    close = (x @ x.T >= 0.93) & np.equal.outer([y for _, _, y in everything], [y for _, _, y in everything])
    top = groups_of(len(everything), lambda i, j: close[i, j])
    for i, (key, _, _) in enumerate(everything[:-1]):
        assert found[key] == (close[i].sum() - 1, top[i], top[i] == i)
    assert found[None][:2] == (close[-1].sum() - 1, top[-1])
    for key, *_ in odd[:6] + odd[7:]:
        assert found[key] == (0, key, True)
    assert link_vectors(rows.limit(0), 0.93).count() == 0


def test_vectors_in_several_lists(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "LIST_ROWS", 100)
    rng = np.random.default_rng(6)
    x = rng.normal(size=(2000, 4)) @ rng.normal(size=(4, 64))
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>, label int")
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= 0.93).sum(axis=1) - 1
    assert {r.vec_id: r.n_links for r in link_vectors(rows, 0.93).collect()} == dict(enumerate(links.tolist()))


def shingle_set(text, size):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def varied_documents(rng):
    """Made-up documents: random ones, near copies of some, and a passage that many share."""
    def words(n):
        return [f"w{k}" for k in rng.integers(0, 3000, n)]

    base = [words(int(rng.integers(1, 120))) for _ in range(40)]
    passage, texts = words(30), [" ".join(b) for b in base]
    for i in rng.integers(0, 40, 120).tolist():
        copy = list(base[i])
        for _ in range(int(rng.integers(0, 4))):
            copy[int(rng.integers(0, len(copy)))] = "edited"
        texts.append(" ".join(copy))
    texts += [" ".join(words(40) + passage) for _ in range(30)]
    return texts + [None, "", "  ", "One", "one", "one two", "ONE two", texts[0], texts[0]]


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_documents_equal_brute_force(spark, size, percent):
    texts = varied_documents(np.random.default_rng(3))
    sets = [shingle_set(t, size) for t in texts]

    def linked(i, j):
        common = len(sets[i] & sets[j])
        return common > 0 and 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common)

    top = groups_of(len(texts), linked)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, near string").repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in document_groups(docs, size, percent).collect()}
    assert found == {i: (len(sets[i]), top[i]) for i in range(len(texts))}
    kept = keep_one_of_each_group(docs, size, percent)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(top)


def test_one_of_repeated_rows_stays(spark):
    text = "some words that stand here more than once " * 3
    docs = spark.createDataFrame([(7, text)] * 5 + [(None, text), (8, "alone"), (None, None), (None, "")], "doc_id bigint, text string")
    kept = keep_one_of_each_group(docs).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["7", "8", "None", "None"]
    assert document_groups(docs.limit(0)).count() == 0


def test_common_passages_bring_no_texts_together(spark, monkeypatch):
    def passage(name, n):
        return " ".join(f"{name}{i}" for i in range(n))

    # Only the two texts of a pair share their first passage; all share the others in other
    # choices, and a word of its own stands between a text's passages.
    rng = np.random.default_rng(8)
    texts = [f" text{i} ".join([passage(f"own{i // 2}x", 60), *(passage(f"common{j}x", 50) for j in rng.choice(12, 4, replace=False))]) for i in range(120)]
    clusters = []

    def block_pairs(rows, keys, *rest):
        clusters.extend(r["count"] for r in rows.where("_query").groupBy(*keys).count().collect())
        return dealt(rows, keys, *rest)

    dealt = shingle_join.block_pairs
    monkeypatch.setattr(shingle_join, "block_pairs", block_pairs)
    document_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).count()
    assert max(clusters) == 2


def test_signature_trees_lose_no_pair():
    rng = np.random.default_rng(4)
    sets = [np.unique(rng.integers(0, 400, n)).astype(np.uint64) for n in rng.integers(1, 60, 150)]
    sets += [np.delete(s, 0) if len(s) > 8 else s for s in sets]
    counts = np.array([len(s) for s in sets])
    half = len(sets) // 3
    one = SignatureTree(np.concatenate(sets[:half]), counts[:half], 256)
    two = SignatureTree(np.concatenate(sets[half:]), counts[half:], 256)
    found = set(zip(*(x.tolist() for x in one.candidates(two, 80))))
    for i in range(half):
        for j in range(len(sets) - half):
            common = len(np.intersect1d(sets[i], sets[half + j]))
            if 100 * common >= 80 * (counts[i] + counts[half + j] - common):
                assert (i, j) in found


def brute_lines(rows, percent=80):
    """What remains of each document, comparing every line with all earlier ones."""
    earlier, known, out = [], set(), {}
    for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        seen, stay = set(), []
        for line in (text or "").split("\n"):
            if not re.search(WORD, line):
                stay.append(line)
                continue
            if line in seen:
                continue
            seen.add(line)
            own, late = set(re.findall(WORD, line)), key is not None and line in known
            if key is not None:
                known.add(line)
                late = late or any(100 * len(own & o) >= percent * len(own | o) for o in earlier)
                earlier.append(own)
            if not late:
                stay.append(line)
        rest = "\n".join(stay)
        if rest == (text or "") or re.search(WORD, rest):
            out[key] = text if text is None else rest
    return out


def test_lines_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    lines = [" ".join(f"w{k}" for k in rng.integers(0, 200, rng.integers(1, 90))) for _ in range(40)]
    rows = []
    for i in range(80):
        own = []
        for k in rng.integers(0, 40, rng.integers(0, 6)).tolist():
            words = lines[k].split(" ")
            if rng.random() < 0.5:
                words[int(rng.integers(0, len(words)))] = f"e{rng.integers(0, 5)}"
            own += [" ".join(words)] + [""] * int(rng.integers(0, 2)) + [" \t"] * int(rng.integers(0, 2))
        rows.append((i, "\n".join(own)))
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, "same line here\nsame line here\n\n\nother"), (None, "same line here\nsame line here"), (104, "two words"), (105, "two words")]
    docs = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id bigint, text string, n_removed_lines int").repartition(3)
    edited, name = remove_repeated_lines(docs)
    assert name != "n_removed_lines"
    assert {r.doc_id: r.text for r in edited.collect()} == brute_lines(rows)
    assert remove_repeated_lines(docs.limit(0))[0].count() == 0


def test_words_are_counted_in_all_lines(spark):
    texts = spark.range(64).selectExpr("xxhash64(id) as _line", "concat('word', id) as _text")
    assert sum(level > 0 for level in word_levels(texts)) == 64


def test_many_variants_of_a_line(spark):
    words = [f"w{k}" for k in range(60)]
    rows = [(i, " ".join(words[:i % 60] + [f"v{i}"] + words[i % 60 + 1:])) for i in range(300)] + [(999, "a line of its own")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id for r in remove_repeated_lines(docs)[0].collect()} == set(brute_lines(rows)) == {0, 999}


def test_one_edited_word_in_a_short_line(spark):
    rows = [(1, "the ship sailed out of the old harbour at noon"), (2, "the ship sailed out of the new harbour at noon"), (3, "the ship stayed in the harbour")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id for r in remove_repeated_lines(docs, percent=75)[0].collect()} == {1, 3}


def test_repeated_rows_beside_a_near_copy(spark):
    words = [f"w{k}" for k in range(80)]
    line, near = " ".join(words), " ".join(words[:-1] + ["edited"])
    docs = spark.createDataFrame([(1, line), (1, line), (2, near), (3, "a line of its own")], "doc_id bigint, text string")
    assert sorted(tuple(r)[:2] for r in remove_repeated_lines(docs)[0].collect()) == [(1, line), (1, line), (3, "a line of its own")]


def test_rows_with_equal_ids_lose_only_their_own_lines(spark):
    rows = [(1, "the first line of all"), (2, "the first line of all\nwhat only this text says"), (2, "another text that stays whole\nwith a second line here")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.text for r in remove_repeated_lines(docs)[0].collect()}
    assert found == {rows[0][1], "what only this text says", rows[2][1]}


def test_short_lines_and_lines_without_spaces(spark):
    rows = [(1, "Read more\n这是一行没有空格的文字\na\tb\tc\td\te"), (2, "Read  more\n这是一行没有空格的文字\na\tb\tc\td\te\tf\nRead less"), (3, "Read more")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id: r.text for r in remove_repeated_lines(docs)[0].collect()} == {1: rows[0][1], 2: "Read less"} == brute_lines(rows)


def test_first_tokens_are_dealt_to_parts(spark):
    tokens = list(range(-20, 20))
    lines = spark.createDataFrame([(1, 1, 0, 40, 0, tokens)], "_line long, _doc long, _at int, _n int, _bits long, _prefix array<int>")
    parts = [[(r._place, r._token) for r in token_places(lines, part).collect()] for part in range(TOKEN_PARTS)]
    assert max(map(len, parts)) < len(tokens)
    assert sorted(sum(parts, [])) == list(enumerate(tokens))


def test_long_lines_with_few_common_words_are_not_compared(spark):
    common = [f"common{k}" for k in range(10)]
    rows = [(i, i, 0, " ".join(common + [f"own{i}x{k}" for k in range(140)])) for i in range(40)]
    texts = spark.createDataFrame(rows, "_line long, _doc long, _at int, _text string")
    lines = line_prefixes(texts, np.zeros(WORD_GROUPS, dtype=np.uint8), 80).cache()
    tokens = [t for r in lines.collect() for t in r._prefix]
    assert len(set(tokens)) < len(tokens)
    assert sum(earlier_pairs(lines, lines, part, 80).count() for part in range(TOKEN_PARTS)) == 0
