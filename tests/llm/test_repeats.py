"""Periodic runs against a search that tries every period and every start."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlake.llm import repeats
from cardlake.llm.repeats import CommonExtensions, find_runs, strongest_run, with_runs


def brute_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(6, 4 * q):
                found.setdefault((start, end - start), q)
            start = max(start + 1, end - q + 1)
    return sorted([start, length, q] for (start, length), q in found.items())


def brute_collapsed(words, runs):
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_sequences(rng, n):
    for _ in range(n):
        letters = int(rng.integers(1, 5))
        base = rng.integers(0, letters, rng.integers(0, 60))
        if rng.random() < 0.5 and len(base):
            at = int(rng.integers(0, len(base)))
            base = np.concatenate([base[:at], np.tile(base[at:at + int(rng.integers(1, 9))], int(rng.integers(2, 9))), base[at:]])
        yield base.astype(np.int64)


def test_common_extensions():
    rng = np.random.default_rng(3)
    for base in made_up_sequences(rng, 40):
        line = np.concatenate([[100], base, [101]])
        tool = CommonExtensions(line)
        i, j = (x.ravel() for x in np.meshgrid(np.arange(len(line)), np.arange(len(line))))
        i, j = i[i != j], j[i != j]
        for a, b, n in zip(i.tolist(), j.tolist(), tool.lengths(i, j).tolist()):
            expected = 0
            while max(a, b) + expected < len(line) and line[a + expected] == line[b + expected]:
                expected += 1
            assert n == expected


@pytest.mark.parametrize("places", [1 << 20, 7])
def test_runs_equal_brute_force(monkeypatch, places):
    monkeypatch.setattr(repeats, "GRID_PLACES", places)
    texts = list(made_up_sequences(np.random.default_rng(4), 400))
    found = [[] for _ in texts]
    for text, *run in zip(*(x.tolist() for x in find_runs(texts))):
        found[text].append(run)
    expected = [brute_runs(t.tolist()) for t in texts]
    assert found == expected
    assert sum(map(len, expected)) > 200


def test_runs_of_odd_texts(spark, monkeypatch):
    long = " ".join(f"w{i % 977}" for i in range(30_000))
    texts = [None, "", " \n\t ", "one", "a a a a a", "a a a a a a", "x  a b\na b a b a\tb a b y", "a b a b a b a b b b b b b b", long, "é é " * 8, "é é " * 8]
    docs = spark.createDataFrame([(t, "kept") for t in texts], "text string, repeats string").coalesce(1)
    found, name = with_runs(docs)
    rows = found.select("text", "repeats", f"{name}.*", strongest_run(F.col(name).runs).alias("best")).collect()
    assert len(rows) == len(texts) and {r.repeats for r in rows} == {"kept"}
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        runs = [[0, 30_000, 977]] if r.text == long else brute_runs(words)
        assert [list(x) for x in r.runs] == runs
        assert r.collapsed == brute_collapsed(words, runs)
        best = max(runs, key=lambda x: (x[1] / x[2], -x[0], -x[2]), default=None)
        assert (r.best and list(r.best)) == best
    assert with_runs(docs.limit(0))[0].collect() == []
