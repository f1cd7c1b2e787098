"""Mixing documents to target token shares of domains, with soft membership.

A classifier trained on a labelled table predicts each document's probability of belonging
to every domain.  Then each document gets a nonnegative rate, its expected number of
copies, so that the expected token totals of the domains match their targets.  The rates
solve a least-squares problem by projected gradient steps: a step needs only the domains'
totals, which Spark sums over a narrow table of token counts and posteriors, and every
document's rate follows from its posterior and the list of past steps.  Nothing is stored
for each document between steps.

Defined results: a null or empty text has no tokens and no evidence, so it gets the
posteriors of an average text; rows with a null or unlisted domain aren't learned from;
equal rows are drawn alike; other columns pass through unchanged.  Of a domain that no
document belongs to, no total can be reached; the steps end when they gain nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.quality_rules import text_slices
from cardlake.llm.tables import fresh_name
from cardlake.llm.words import split_words
from cardlake.session import landed

TEXTS_PER_DOMAIN = 1000
BUCKETS = 4096
TOLERANCE = 1e-3


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word counts, and the normalised frequencies of hashed byte pairs of whole texts."""
    counts = np.zeros(len(texts), dtype=np.int64)
    x = np.zeros((len(texts), BUCKETS), dtype=np.float32)
    at = 0
    for part in text_slices(texts, 1 << 18):
        words = split_words(part)
        counts[at:at + len(part)] = words.counts()
        pairs = (words.data[:-1].astype(np.uint32) * 2654435761 + words.data[1:].astype(np.uint32) * 40503) >> 7 & (BUCKETS - 1)
        for i, (lo, hi) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()), at):
            if hi - lo > 1:
                x[i] = np.bincount(pairs[lo:hi - 1], minlength=BUCKETS)
        at += len(part)
    # In place and by a few rows: a second copy of the table would double the memory.
    for lo in range(0, len(x), 256):
        rows = x[lo:lo + 256]
        np.sqrt(rows, out=rows)
        rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
    return counts, x


@dataclass
class DomainClassifier:
    """Softmax regression over hashed byte pairs."""

    domains: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def posteriors(self, x: np.ndarray) -> np.ndarray:
        z = x @ self.weights + self.bias
        p = np.exp(z - z.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)


def fit_classifier(texts: list[str], labels: list[str], domains: list[str], steps: int = 300) -> DomainClassifier:
    """Accelerated gradient descent on labelled texts."""
    _, x = features(pa.array(texts, pa.string()))
    y = np.array([[d == label for d in domains] for label in labels], dtype=np.float32).reshape(len(labels), len(domains))
    model = DomainClassifier(domains, np.zeros((BUCKETS, len(domains)), dtype=np.float32), np.log(y.mean(axis=0) + 1e-3) if len(y) else np.zeros(len(domains)))
    speed = np.zeros_like(model.weights)
    for _ in range(steps if len(y) else 0):
        slope = x.T @ (model.posteriors(x) - y).astype(np.float32) / len(y) + 1e-5 * model.weights
        speed = 0.9 * speed - 4.0 * slope
        model.weights += speed
    return model


def train_classifier(labelled: DataFrame, domain: str, domains: list[str], key: str = "doc_id", text: str = "text", texts_per_domain: int = TEXTS_PER_DOMAIN) -> DomainClassifier:
    """Learn from at most ``texts_per_domain`` texts of each domain, chosen by a hash of
    their keys.  Of rows with the same key and domain, the lowest text counts."""
    own = labelled.select(F.col(key).alias("_key"), F.col(domain).alias("_domain"), F.col(text).alias("_text"))
    own = own.where(F.col("_domain").isin(domains) & F.col("_key").isNotNull())
    keys = own.select("_key", "_domain", F.xxhash64("_key", F.lit(11)).alias("_hash"))
    # Low hashes, of twice as many keys as are wanted: only these few are ranked.
    sizes = keys.groupBy("_domain").agg(F.approx_count_distinct("_key").alias("_keys"))
    low = keys.join(F.broadcast(sizes), "_domain").where((F.col("_hash") / 2.0**64 + 0.5) * F.col("_keys") <= 2 * texts_per_domain + 100)
    place = F.row_number().over(Window.partitionBy("_domain").orderBy("_hash", "_key"))
    chosen = low.select("_key", "_domain", "_hash").distinct().withColumn("_place", place).where(F.col("_place") <= texts_per_domain).select("_key", "_domain")
    # The chosen keys are at most texts_per_domain for each domain.
    sample = own.where(F.col("_text").isNotNull()).join(F.broadcast(chosen), ["_key", "_domain"]).groupBy("_key", "_domain").agg(F.min("_text").alias("_text")).collect()
    sample.sort(key=lambda r: (str(r._key), r._text))
    return fit_classifier([r._text for r in sample], [r._domain for r in sample], domains)


@dataclass
class Rates:
    """Document rates as a function of posteriors: the gradient steps taken so far."""

    least: float
    size: float = 1.0
    slopes: list[np.ndarray] = field(default_factory=list)

    def of(self, posteriors: np.ndarray) -> np.ndarray:
        rate = np.ones(len(posteriors))
        for slope in self.slopes:
            rate = np.maximum(rate - self.size * (posteriors @ slope), self.least)
        return rate


def _sums(membership: DataFrame, n: int, of) -> np.ndarray:
    """Sum, over all documents, of the rows that ``of(tokens, posteriors)`` gives."""

    def add(batches):
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                p = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, n)
                total = total + of(batch.column(0).to_numpy(zero_copy_only=False).astype(np.float64), p)
        if not np.isscalar(total):
            flat = np.asarray(total).reshape(-1)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["i", "v"])

    rows = membership.mapInArrow(add, "i bigint, v double").groupBy("i").agg(F.sum("v").alias("v")).collect()
    return np.array([r.v for r in sorted(rows, key=lambda r: r.i)])  # one for each domain or pair of domains


def fit_rates(membership: DataFrame, targets: np.ndarray, least: float = 0.0) -> Rates:
    """Rates of at least ``least`` whose domain totals match the target shares.

    With ``least`` above zero the grand total grows until every domain can reach its share;
    otherwise it stays as it is.  ``membership`` has a token count and an array of
    posteriors for each document.
    """
    n = len(targets)
    shares = targets / targets.sum()
    start = _sums(membership, n, lambda t, p: np.concatenate([t @ p, ((p * t[:, None]).T @ p).reshape(-1)]))
    rates = Rates(least)
    if not len(start) or start[:n].sum() == 0:
        return rates
    tokens = start[:n].sum()
    current, curve = start[:n] / tokens, start[n:].reshape(n, n) / tokens
    goal = shares * (max(1.0, least * (current / np.maximum(shares, 1e-9)).max()) if least else 1.0)
    rates.size = 1 / np.linalg.eigvalsh(curve).max()
    error = np.inf
    while True:
        gap = current - goal
        gain, error = error - np.linalg.norm(gap), np.linalg.norm(gap)
        if np.abs(gap).max() <= TOLERANCE or gain <= TOLERANCE * error * 0.1:
            return rates
        rates.slopes.append(gap)
        current = _sums(membership, n, lambda t, p: (t * rates.of(p)) @ p) / tokens


def mixing_rates(docs: DataFrame, model: DomainClassifier, targets: Mapping[str, float], least: float = 0.0, text: str = "text") -> tuple[DataFrame, str]:
    """Adds a struct column with ``n_words``, the ``posteriors`` in the order of
    ``targets`` and the ``rate``; returns the table and the column's name."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def membership(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        counts, p = np.zeros(0, dtype=np.int64), np.zeros((0, len(targets)))
        for at in range(0, len(texts), 500):
            own, x = features(texts.slice(at, 500))
            counts, p = np.concatenate([counts, own]), np.concatenate([p, shared.value.posteriors(x)])
        return counts, p

    def lists(p: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(np.arange(len(p) + 1, dtype=np.int32) * p.shape[1], p.reshape(-1))

    def measure(texts: pa.Array) -> pa.Array:
        counts, p = membership(texts)
        return pa.StructArray.from_arrays([pa.array(counts), lists(p)], ["n_words", "posteriors"])

    udf = F.arrow_udf(measure, "struct<n_words:bigint,posteriors:array<double>>")
    narrow = landed(docs.select(udf(F.col(text)).alias("m")).select("m.*"), "domain_membership")
    rates = fit_rates(narrow, np.array(list(targets.values()), dtype=np.float64), least)

    def rate(texts: pa.Array) -> pa.Array:
        counts, p = membership(texts)
        return pa.StructArray.from_arrays([pa.array(counts), lists(p), pa.array(rates.of(p))], ["n_words", "posteriors", "rate"])

    name = fresh_name(docs, "mix")
    return docs.withColumn(name, F.arrow_udf(rate, "struct<n_words:bigint,posteriors:array<double>,rate:double>")(F.col(text))), name


def copies(rate: Column, *key: Column) -> Column:
    """How often to take a document: its rate, rounded up or down by a hash of its key in
    such a way that the expected number is the rate."""
    chance = (F.xxhash64(*key, F.lit(29)).bitwiseAND(F.lit((1 << 30) - 1))) / float(1 << 30)
    return (F.floor(rate) + F.when(chance < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def mix_documents(docs: DataFrame, targets: Mapping[str, float], domain: str, least: float = 1.0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The mixed corpus: each document as often as its rate says.  At the default least
    rate of 1 no document is lost, and scarce domains are repeated."""
    model = train_classifier(docs, domain, list(targets), key, text)
    rated, name = mixing_rates(docs, model, targets, least, text)
    times = copies(F.col(name).rate, F.col(key), F.col(text))
    return rated.withColumn(name, F.explode(F.array_repeat(F.lit(0), times))).select(*docs.columns)
