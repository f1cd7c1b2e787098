"""Domain mixing and language-model scores on small made-up texts."""

import math
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardlake.llm.domain_mix import copies, features, mix_documents, mixing_rates, train_classifier
from cardlake.llm.language_model import score_texts

ENGLISH = "the house and garden were quiet that evening while they walked home with their friends".split()
GERMAN = "der hund und die katze schliefen noch als wir abends durch den wald nach hause gingen".split()
SHARES = {"en": 0.5, "de": 0.5}


def texts_of(rng, words, n):
    return [" ".join(rng.choice(words, rng.integers(20, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(1)
    rows = [(t, "en") for t in texts_of(rng, ENGLISH, 150)] + [(t, "de") for t in texts_of(rng, GERMAN, 50)]
    rows += [(None, "en"), ("", "de"), (rows[0][0], None), (rows[0][0], "en"), (rows[0][0], "unlisted")]
    return spark.createDataFrame([(i, t, d, 5) for i, (t, d) in enumerate(rows)], "doc_id bigint, text string, lang string, mix int").repartition(3)


def test_rates_match_targets(docs):
    model = train_classifier(docs, "lang", list(SHARES))
    rated, name = mixing_rates(docs, model, SHARES)
    m = F.col(name)
    totals = rated.agg(*(F.sum(m.n_words * m.posteriors[i] * m.rate) for i in range(2)), F.sum(m.n_words), F.min(m.rate)).first()
    assert totals[0] / totals[2] == pytest.approx(0.5, abs=0.01) and totals[1] / totals[2] == pytest.approx(0.5, abs=0.01)
    assert totals[3] >= 0
    right = rated.where("length(text) > 0 and doc_id < 200").where((m.posteriors[0] > 0.5) == (F.col("lang") == "en"))
    assert right.count() == 200


def test_mix_keeps_every_document(docs):
    mixed = mix_documents(docs, SHARES, "lang", least=1.0)
    assert mixed.columns == docs.columns
    found = Counter(r.doc_id for r in mixed.collect())
    assert set(found) == {r.doc_id for r in docs.collect()}
    german = sum(n for i, n in found.items() if 150 <= i < 200)
    assert 120 <= german <= 180  # 50 documents, wanted as often as the 150 others
    assert mix_documents(docs.limit(0), SHARES, "lang").count() == 0


def test_copies_follow_the_rate(spark):
    rows = spark.range(4000).select(F.sum(copies(F.lit(1.25), F.col("id"))), F.min(copies(F.lit(1.25), F.col("id"))), F.max(copies(F.lit(2.0), F.col("id")))).first()
    assert abs(rows[0] / 4000 - 1.25) < 0.03 and rows[1:] == (1, 2)


def tokens_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]


def test_language_scores(docs):
    training = F.col("doc_id") % 5 != 0
    scored, name = score_texts(docs.drop("mix").withColumn("text_key", F.lit("kept")), training)
    rows = scored.collect()
    counts = Counter(w for r in rows if r.doc_id % 5 for w in tokens_of(r.text))
    total, norm = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    assert len(rows) == docs.count()
    for r in rows:
        words, s = tokens_of(r.text), r[name]
        assert (s.n_tokens, s.n_known, s.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert s.unigram_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / norm) for w in words))
        assert r.text_key == "kept"
    held_out = [r[name] for r in rows if r.doc_id % 5 == 0]
    assert sum(s.score for s in held_out) > sum(s.unigram_score for s in held_out)


def test_language_scores_without_training_texts(docs):
    scored, name = score_texts(docs, F.lit(False))
    assert {(r[name].n_known, r[name].train_tokens) for r in scored.collect()} == {(0, 0)}
    assert score_texts(docs.limit(0), F.lit(True))[0].count() == 0


def test_features_are_held_once():
    texts = pa.array(texts_of(np.random.default_rng(3), ENGLISH, 2000) + [None])
    features(texts)
    tracemalloc.start()
    _, x = features(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.5 * x.nbytes
