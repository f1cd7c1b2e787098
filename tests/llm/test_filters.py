"""URL filters, quality rules and the compression classifier."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardlake.llm.compression_classifier import fit, quality_score, train_classifier
from cardlake.llm.quality_rules import judge_documents, keep_good_documents, measure
from cardlake.llm.url_filter import GlobAutomaton, HostRule, filter_urls

SPACE = r"[^\x20\x09-\x0D]+"


def as_pattern(glob):
    kinds = {"**": "(?s:.*)", "*": "[^/]*"}
    return re.compile("".join(kinds.get(p, re.escape(p)) for p in re.split(r"(\*\*|\*)", glob)))


def test_automaton_equals_regular_expressions():
    rng = np.random.default_rng(1)
    globs = ["".join(rng.choice(["a", "b", "/", "*", "**", "."], rng.integers(1, 9))) for _ in range(60)] + ["", "**", "*"]
    texts = ["".join(rng.choice(list("ab/."), rng.integers(0, 12))) for _ in range(400)] + [""]
    found = GlobAutomaton(globs).match([t.encode() for t in texts])
    for j, glob in enumerate(globs):
        # Three stars in a row read as "**" and "*", which together match what "**" does.
        pattern = as_pattern(glob)
        assert [bool(pattern.fullmatch(t)) for t in texts] == found[:, j].tolist(), glob


def test_url_rules(spark):
    rules = [HostRule("org", "/", "allow"), HostRule("example.org", "/en/1", "block"), HostRule("com", "/de/", "block")]
    cases = {
        "http://a.example.org/en/12?x=1": ("a.example.org", "/en/12", "example.org/en/1", "block"),
        "HTTPS://WWW.Example.ORG/en/2": ("www.example.org", "/en/2", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://notexample.org/en/1": ("notexample.org", "/en/1", "org/", "allow"),
        "http://x.net/a.com/de/": ("x.net", "/a.com/de/", None, "allow"),
        "http://x.com/de/#top": ("x.com", "/de/", "com/de/", "block"),
        "http://x.net/photo.jpg?size=1": ("x.net", "/photo.jpg", None, "block"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://x.net/" + "long/" * 3000: ("x.net", "/" + "long/" * 3000, None, "allow"),
    }
    pages = spark.createDataFrame([(u, "kept") for u in [*cases, None]], "url string, url_verdict string")
    judged, name = filter_urls(pages, rules)
    rows = judged.collect()
    assert len(rows) == len(cases) + 1 and name != "url_verdict"
    for r in rows:
        assert tuple(r[name]) == cases[r.url] and r.url_verdict == "kept"


def brute_measures(text):
    text = text or ""
    words = re.findall(SPACE, text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(SPACE, line)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), len(lines)]


def test_measures_equal_brute_force():
    rng = np.random.default_rng(4)
    texts = ["".join(rng.choice(["a ", "b ", "é ", "c\n", " ", "#", "\t"], rng.integers(0, 60))) for _ in range(300)] + [None, "", " ", "one", "a b c a b c", "x\n" * 5000]
    found = measure(pa.array(texts, pa.string())).to_pylist()
    assert [list(f.values()) for f in found] == [brute_measures(t) for t in texts]


def test_bad_hosts_lose_their_documents(spark):
    good = " ".join(f"word{i}" for i in range(60))
    noisy = " ".join(f"w{i}###" for i in range(60))
    rows = [(i, good, "good", 1) for i in range(40)] + [(100 + i, noisy, "bad", 1) for i in range(39)] + [(200, good, "bad", 1), (201, good, None, 1), (202, "short", "good", 1), (203, None, "good", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, quality int")
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*range(40), 201}
    judged, name = judge_documents(docs)
    assert judged.where(F.col(name).host_rate > 0.6).select("source").distinct().collect()[0].source == "bad"
    assert keep_good_documents(docs.limit(0)).count() == 0


def made_texts(rng, n):
    """Made-up texts: sentences of common words, and symbol noise."""
    words = "the of and to in is was for that on with as by at from this have had but not are they his her".split()
    good = [" ".join(rng.choice(words, rng.integers(20, 80))) + "." for _ in range(n)]
    bad = [" ".join("".join(rng.choice(list("#%$!xqz"), 6)) for _ in range(rng.integers(20, 80))) for _ in range(n)]
    return good, bad


def test_compression_classifier_tells_held_out_texts():
    rng = np.random.default_rng(5)
    good, bad = made_texts(rng, 300)
    model = fit([(t, 1) for t in good[:200]] + [(t, 0) for t in bad[:200]])
    scores = model.score(good[200:] + bad[200:])
    assert ((scores >= 0.5) == (np.arange(200) < 100)).mean() > 0.97
    assert model.score([None, "", " \n"]).tolist() == [0, 0, 0]
    assert model.score([good[0] * 200])[0] > 0.5
    assert fit([("a", 1)], 0.9).score(["any text", ""]).tolist() == pytest.approx([0.9, 0])


def test_compression_classifier_over_tables(spark):
    good, bad = made_texts(np.random.default_rng(6), 60)
    texts = [*zip(good, [1] * 60), *zip(bad, [0] * 60), (None, 1), ("", None)]
    docs = spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(texts)], "doc_id bigint, text string, label string")
    labels = spark.createDataFrame([(i, q) for i, (_, q) in enumerate(texts)] + [(None, 1), (9999, 0)], "doc_id bigint, quality int")
    model = train_classifier(docs, labels, "quality")
    rows = docs.withColumn("score", quality_score(model, spark, F.col("text"))).collect()
    assert len(rows) == len(texts)
    assert all((r.score > 0.5) == (r.doc_id < 60) for r in rows)
