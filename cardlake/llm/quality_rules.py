"""Quality rules for documents, judged per document and per host.

Every text is measured once by vectorised counts.  A document that breaks a hard rule is
rejected on its own.  Softer rules only give evidence: their failures are added up per
host, each host's failure rate is shrunk towards the rate of all hosts by a beta prior
whose strength is estimated from the spread between hosts, and documents of hosts whose
shrunk rate is too high are rejected together.

Defined results: a null or empty text has no words and fails; a null host is a host of its
own; repeated rows are judged alike; other columns pass through unchanged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.tables import fresh_name
from cardlake.llm.words import mix, split_words, sum_by_text, text_bytes

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 0.3
MAX_DUPLICATE_LINE_SHARE = 0.5
# A host is rejected when its shrunk failure rate is above this.
MAX_HOST_RATE = 0.6

MEASURES = "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,n_lines:bigint>"
WINDOW = 3

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_SPACE = np.zeros(256, dtype=bool)
_SPACE[list(b" \t\n\x0b\x0c\r")] = True


def repeated_words(first: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Per text, the words inside windows of three words that the text has twice or more."""
    counts = np.diff(first)
    covered = np.zeros(len(hashes), dtype=bool)
    n = len(hashes) - WINDOW + 1
    text = np.repeat(np.arange(len(counts)), counts)
    if n > 0:
        key = mix(text[:n].astype(np.uint64) + np.uint64(1))
        for i in range(WINDOW):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + hashes[i:n + i])
        at = np.flatnonzero(text[:n] == text[WINDOW - 1:])
        order = at[np.argsort(key[at])]
        same = key[order][1:] == key[order][:-1]
        twice = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
        for i in range(WINDOW):
            covered[twice + i] = True
    return np.bincount(text[covered], minlength=len(counts))


def duplicate_lines(data: np.ndarray, bounds: np.ndarray) -> tuple[list[int], list[int]]:
    """Per text, the lines with a word that equal an earlier line, and all lines with a word."""
    repeats, lines = [], []
    raw = data.tobytes()
    for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        own = [line for line in raw[lo:hi].split(b"\n") if line.strip(b" \t\r\x0b\x0c")]
        lines.append(len(own))
        repeats.append(len(own) - len(set(own)))
    return repeats, lines


def measure(texts: pa.Array) -> pa.Array:
    """The counts of each text, as a struct."""
    parts = []
    for piece in text_slices(texts):
        words = split_words(piece)
        chars = ((words.data & 0xC0) != 0x80) & ~_SPACE[words.data]
        repeats, lines = duplicate_lines(words.data, words.bounds)
        parts.append(np.stack([
            words.counts(),
            sum_by_text(chars, words.bounds),
            sum_by_text(_SYMBOL[words.data], words.bounds),
            repeats,
            repeated_words(words.first, words.hashes()),
            lines,
        ]).astype(np.int64))
    columns = np.concatenate(parts, axis=1) if parts else np.zeros((6, 0), dtype=np.int64)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], names)


def text_slices(texts: pa.Array, max_bytes: int = 4 << 20) -> list[pa.Array]:
    """Consecutive slices of a column of texts with at most ``max_bytes`` each, or one text."""
    _, bounds = text_bytes(texts)
    out, lo = [], 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + max_bytes, side="right")) - 1)
        out.append(texts.slice(lo, hi - lo))
        lo = hi
    return out


def with_measures(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Adds a struct column of the counts, and whether the hard and the soft rules fail."""
    m = F.col(name)
    hard = (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEATED_PERCENT * m.n_words)
    soft = hard | (m.n_symbols > MAX_SYMBOLS_PER_WORD * m.n_words) | (m.n_dup_lines > MAX_DUPLICATE_LINE_SHARE * m.n_lines)
    return docs.withColumn(name, F.arrow_udf(measure, MEASURES)(F.col(text))).withColumn(
        name, m.withField("hard_failed", hard).withField("soft_failed", soft)
    )


def host_rates(measured: DataFrame, host: str, name: str) -> DataFrame:
    """Per host: documents, failures and the failure rate shrunk by an empirical beta prior.

    The prior's mean is the failure rate of all documents.  Its strength follows from the
    variance between hosts by the method of moments: the part of the spread that is more
    than chance makes the prior weaker.
    """
    hosts = measured.groupBy(F.col(host).alias("_host")).agg(
        F.count("*").alias("_docs"), F.count_if(F.col(name).soft_failed).alias("_failed")
    )
    total = hosts.agg(
        F.sum("_docs").alias("n"), F.sum("_failed").alias("k"), F.count("*").alias("hosts"),
        F.sum(F.col("_docs") * F.col("_docs")).alias("nn"), F.sum(F.col("_failed") * F.col("_failed") / F.col("_docs")).alias("kk"),
    ).first()
    n, mean = total.n or 0, (total.k or 0) / max(total.n or 0, 1)
    chance = mean * (1 - mean)
    # Weighted variance between hosts, less what binomial chance alone gives.
    spread = (total.kk or 0.0) - n * mean * mean - (total.hosts - 1) * chance
    weight = n - (total.nn or 0) / max(n, 1)
    variance = spread / weight if weight > 0 else 0.0
    strength = chance / variance - 1 if variance > chance * 1e-6 else 1e6
    strength = min(max(strength, 1.0), 1e6)
    return hosts.select("_host", ((F.col("_failed") + mean * strength) / (F.col("_docs") + strength)).alias("_rate"))


def judge_documents(docs: DataFrame, text: str = "text", host: str = "source") -> tuple[DataFrame, str]:
    """Adds one struct column to every document: the counts, ``hard_failed``,
    ``soft_failed``, the host's shrunk failure rate ``host_rate`` and ``kept``.

    Returns the table and the column's name.  The texts are measured twice, once for the
    hosts' totals and once for the verdicts, instead of moving or storing them.
    """
    name = fresh_name(docs, "quality")
    measured = with_measures(docs, text, name)
    rates = host_rates(with_measures(docs.select(text, host), text, name), host, name)
    own_host, rate = fresh_name(docs, "_host"), fresh_name(docs, "_rate")
    joined = measured.join(rates.toDF(own_host, rate), F.col(host).eqNullSafe(F.col(own_host)), "left")
    m = F.col(name)
    kept = ~m.hard_failed & (F.col(rate) <= MAX_HOST_RATE)
    judged = joined.withColumn(name, m.withField("host_rate", F.col(rate)).withField("kept", kept))
    return judged.select(*docs.columns, name), name


def keep_good_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that pass, with their own columns."""
    judged, name = judge_documents(docs, text, host)
    return judged.where(F.col(name).kept).select(*docs.columns)
