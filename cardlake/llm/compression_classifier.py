"""Quality classifier that compresses texts with two dictionaries.

One zstandard dictionary is trained on texts labelled good, one on texts labelled bad.  A
text that compresses better with the good dictionary resembles the good texts.  The
difference of the two compressed sizes, normalised by the size, is turned into a
probability by a logistic curve fitted on labelled texts that neither dictionary has seen.
The curve also knows the text's length and how far it compresses by itself, which say how
much a difference means.

Training takes at most ``max_texts`` texts of each label, chosen by a hash of their keys;
scoring covers every text as a whole.

Defined results: a null text, or one without words, scores 0; equal texts get equal
scores; rows with a null label are not learned from; without texts of both labels, every
text that isn't blank scores the share of good labels, from 0.01 to 0.99 (0.5 without
labels); other columns pass through unchanged.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_TEXTS = 4000
DICTIONARY_BYTES = 96 << 10
SAMPLE_BYTES = 2048
# Long texts are compressed in parts, so that the dictionaries count for all of a text.
PART_BYTES = 8192
LEVEL = 3


@dataclass(frozen=True)
class CompressionModel:
    """The two dictionaries and the weights of the calibration."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        return [_compressor(self.good), _compressor(self.bad), _compressor(b"")]

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is good."""
        x = features([(t or "").encode() for t in texts], self.compressors())
        empty = np.array([not (t or "").strip() for t in texts], dtype=bool)
        return np.where(empty, 0.0, _logistic(x @ np.array(self.weights)))


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    if data:
        data.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False)
    return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def features(texts: list[bytes], compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """A constant, the size difference over the compressed and over the plain size, and how
    far each text compresses by itself, which places the difference."""
    parts = [[t[i:i + PART_BYTES] for i in range(0, len(t), PART_BYTES)] or [b""] for t in texts]
    good, bad, plain = (np.array([sum(len(c.compress(x)) for x in p) for p in parts], dtype=np.float64) for c in compressors)
    size = np.array([len(t) for t in texts], dtype=np.float64) + 1
    by_packed = (bad - good) / (bad + good)
    by_size = (bad - good) / size
    ratio = plain / (size + 20)
    return np.stack([np.ones(len(size)), 10 * by_packed, 50 * by_size, 10 * np.minimum(ratio, 0.5), 3 / np.sqrt(np.minimum(size, PART_BYTES) / 100 + 1)], axis=1)


def train_dictionary(texts: list[bytes]) -> bytes:
    """A dictionary from whole texts, cut into samples.  Lines that several texts share are
    boilerplate; they say nothing about quality and are left out."""
    shared = Counter(line for t in texts for line in set(t.split(b"\n")))
    samples = []
    for t in texts:
        own = b"\n".join(line for line in t.split(b"\n") if shared[line] == 1)
        samples += [own[i:i + SAMPLE_BYTES] for i in range(0, len(own), SAMPLE_BYTES)]
    samples = [s for s in samples if len(s) >= 16]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        # Too few texts for the trainer: the texts themselves are the dictionary.
        return b"".join(samples)[-DICTIONARY_BYTES:]


def fit_weights(x: np.ndarray, good: np.ndarray, good_share: float) -> tuple[float, ...]:
    """Logistic regression by Newton's method; the labels weigh as in the whole table."""
    weight = np.where(good, good_share / good.mean(), (1 - good_share) / (1 - good.mean()))
    w = np.zeros(x.shape[1])
    ridge = np.eye(len(w)) * 1e-3 * len(x)
    ridge[0, 0] = 1e-6
    for _ in range(50):
        p = _logistic(x @ w)
        slope = x.T @ (weight * (good - p)) - ridge @ w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge
        move = np.linalg.solve(curve, slope)
        w += move * min(1.0, 5 / (np.abs(move).max() + 1e-12))
        if np.abs(move).max() < 1e-8:
            break
    return tuple(w.tolist())


def fit(texts: list[tuple[str, int]], good_share: float = 0.5) -> CompressionModel:
    """Train on (text, label) pairs; every third one only calibrates.  ``good_share`` is the
    share of good texts among all labelled ones."""
    if {label for _, label in texts} != {0, 1}:
        return CompressionModel(b"", b"", (float(np.log(good_share / (1 - good_share))), 0.0, 0.0, 0.0, 0.0))
    parts: list[list[list[bytes]]] = [[[], []], [[], []]]
    seen = [0, 0]
    for text, label in texts:
        parts[seen[label] % 3 == 2][label].append(text.encode())
        seen[label] += 1
    train, held = parts
    held = [h or t for h, t in zip(held, train)]
    model = CompressionModel(train_dictionary(train[1]), train_dictionary(train[0]), ())
    x = features(held[0] + held[1], model.compressors())
    return CompressionModel(model.good, model.bad, fit_weights(x, np.arange(len(x)) >= len(held[0]), good_share))


def train_classifier(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text", max_texts: int = MAX_TEXTS) -> CompressionModel:
    """Learn from at most ``max_texts`` documents of each label (1 good, 0 bad)."""
    rows = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label")).where("_key is not null")
    order = F.xxhash64("_key", F.lit(7))
    share = rows.agg(F.coalesce(F.avg((F.col("_label") == 1).cast("double")), F.lit(0.5))).first()[0]
    chosen = None
    for value in (0, 1):
        own = rows.where(F.col("_label") == value).orderBy(order, "_key").limit(max_texts)
        chosen = own if chosen is None else chosen.union(own)
    # At most twice max_texts short rows.
    found = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_key")
    sample = found.where("_text is not null").select("_key", "_text", "_label").collect()
    return fit([(r._text, r._label) for r in sorted(sample, key=lambda r: (hash(r._key), r._text))], min(max(share, 0.01), 0.99))


def quality_score(model: CompressionModel, spark, text: Column) -> Column:
    """The score of each text, from 0 to 1."""
    shared = spark.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts.to_pylist()), pa.float64())

    return F.arrow_udf(score, "double")(text)
