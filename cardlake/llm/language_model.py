"""Language-model scores from a hashed maximum-entropy model with class-factored softmax.

A token's probability is that of its class given the words before it, times that of its
group of words within the class, again given the words before it, times its share of the
group.  Classes come from the ends of words, groups from hashes of whole words.  Both
probabilities are softmaxes over hashed features: preceding word, pairs of preceding
classes, and words further back (skips).  The shares follow from the counts of all training
tokens, smoothed, so that an untrained model scores as a unigram model does.

Training runs over all training texts.  Every task takes gradient steps on its own texts,
and the tasks' weights are averaged, some at a time; this is repeated ``rounds`` times.  The
number of weights grows with the texts, up to ``MAX_BUCKETS`` rows.

Counts are exact.  Every task sends its distinct words, packed, to the owners of their hash
ranges, which add them up and answer with sums for the texts of each packet, not with the
vocabulary.

Defined results: a null text is empty; an empty text has one token, its end; equal texts get
equal scores; without training texts every word is unknown; other columns pass through
unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.quality_rules import text_slices
from cardlake.llm.tables import fresh_name
from cardlake.llm.words import mix, split_words
from cardlake.session import landed

CLASSES, GROUPS = 56, 32
CELLS = CLASSES * GROUPS
# The group depends on the first feature only, the preceding word.
GROUP_FEATURES = 1
# Bucket numbers of 16 bits are sorted much faster.
MIN_BUCKETS, MAX_BUCKETS = 1 << 14, 1 << 16
BUCKET_BYTES = 1 << 16
SMOOTHING = 0.1
STEP_TOKENS = 16384
RATE = 0.5
RANGE_BYTES = 48 << 20
SLICE_WEIGHTS = 1 << 17
AVERAGED = 64
END_HASH = np.uint64(0x0E0D0E0D0E0D0E0D)


@dataclass
class Tokens:
    """Word hashes, classes and groups of texts in a row, an end token after each text's words."""

    hashes: np.ndarray
    classes: np.ndarray
    groups: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> Tokens:
        words = split_words(texts)
        counts = words.counts() + 1
        ends = np.cumsum(counts) - 1
        inside = np.ones(int(counts.sum()), dtype=bool)
        inside[ends] = False
        hashes = np.full(len(inside), END_HASH)
        hashes[inside] = words.hashes(fold_case=True)
        last = words.data[words.ends - 1].astype(np.uint32)
        before = np.where(words.ends - words.starts > 1, words.data[np.maximum(words.ends - 2, 0)], 0).astype(np.uint32)
        last, before = (np.where((x >= 65) & (x <= 90), x + 32, x) for x in (last, before))
        classes = np.full(len(inside), CLASSES - 1, dtype=np.int64)
        classes[inside] = ((last * 2654435761 + before * 40503) >> 9) % (CLASSES - 1)
        return Tokens(hashes, classes, (hashes >> np.uint64(11)).astype(np.int64) % GROUPS, counts)

    def cells(self) -> np.ndarray:
        return self.classes * GROUPS + self.groups

    def features(self, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """The buckets of each token's features, a row for each feature: for its class, and
        for its group within that class."""
        at = np.arange(len(self.hashes)) - np.repeat(np.cumsum(self.counts) - self.counts, self.counts)

        def back(values: np.ndarray, n: int) -> np.ndarray:
            out = np.full(len(values), np.uint64(0xFFFF), dtype=np.uint64)
            out[n:] = values[:-n] if n < len(values) else out[n:]
            out[at < n] = np.uint64(0xFFFF)
            return out

        c = self.classes.astype(np.uint64)
        c1, c2, c3 = back(c, 1), back(c, 2), back(c, 3)
        seeds = [back(self.hashes, 1), c1 * np.uint64(65537) + c2, back(self.hashes, 2), c2 * np.uint64(65537) + c3]
        hashed = [mix(s + np.uint64((i + 1) * 0x9E3779B97F4A7C15 % 2**64)) for i, s in enumerate(seeds)]
        within = c * np.uint64(0xD1B54A32D192ED03)
        last = np.uint64(buckets - 1)
        return np.stack([(h & last).astype(np.uint16) for h in hashed]), np.stack([(((h ^ within) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) & last).astype(np.uint16) for h in hashed[:GROUP_FEATURES]])


def softmax(weights: np.ndarray, bias: np.ndarray, features: np.ndarray) -> np.ndarray:
    z = np.take(weights, features[0], axis=0) + bias
    for f in features[1:]:
        z += np.take(weights, f, axis=0)
    z -= z.max(axis=1, keepdims=True)
    np.exp(z, out=z)
    z /= z.sum(axis=1, keepdims=True)
    return z


@dataclass
class Model:
    """The weights of both softmaxes, and their values without any feature: ``share`` holds
    the share of training tokens of each class (row) and group (column)."""

    weights: tuple[np.ndarray, np.ndarray]
    share: np.ndarray

    @staticmethod
    def of(flat: np.ndarray, share: np.ndarray) -> Model:
        """A model from all its weights in a row, which it changes in place."""
        classes = len(flat) // (CLASSES + GROUPS) * CLASSES
        return Model((flat[:classes].reshape(-1, CLASSES), flat[classes:].reshape(-1, GROUPS)), share)

    def probabilities(self, tokens: Tokens, lo: int, features: tuple[np.ndarray, np.ndarray]):
        """For some tokens from ``lo`` on, each softmax with its weights, features and outcome."""
        own = slice(lo, lo + STEP_TOKENS)
        bias = np.log(self.share).astype(np.float32)
        outcomes = (np.log(self.share.sum(axis=1)).astype(np.float32), tokens.classes[own]), (bias[tokens.classes[own]], tokens.groups[own])
        for weights, f, (start, y) in zip(self.weights, features, outcomes):
            yield weights, f[:, own], y, softmax(weights, start, f[:, own])

    def train(self, tokens: Tokens, strength: np.ndarray) -> None:
        """Gradient steps over the tokens, in place, with a rate that falls for busy features."""
        features = tokens.features(len(self.weights[0]))
        for lo in range(0, len(tokens.classes), STEP_TOKENS):
            for (weights, f, y, slope), busy in zip(self.probabilities(tokens, lo, features), strength):
                slope[np.arange(len(y)), y] -= 1
                for own in f:
                    order = np.argsort(own, kind="stable")
                    own = own[order]
                    starts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
                    total = np.add.reduceat(np.take(slope, order, axis=0), starts, axis=0)
                    row = own[starts]
                    busy[row] += (total**2).sum(axis=1)
                    weights[row] -= RATE * total / np.sqrt(busy[row, None] + 1)

    def gains(self, tokens: Tokens) -> np.ndarray:
        """Each token's log10 probability less that of its share alone."""
        features = tokens.features(len(self.weights[0]))
        out = -np.log10(self.share[tokens.classes, tokens.groups])
        for lo in range(0, len(out), STEP_TOKENS):
            for _, _, y, p in self.probabilities(tokens, lo, features):
                out[lo:lo + STEP_TOKENS] += np.log10(np.maximum(p[np.arange(len(y)), y], 1e-30))
        return out


def train_model(texts: DataFrame, share: np.ndarray, buckets: int, rounds: int) -> Model:
    """Average the weights that the tasks reach on their own texts, by their tokens."""
    flat = np.zeros(buckets * (CLASSES + GROUPS), dtype=np.float32)
    n_tasks = texts.rdd.getNumPartitions()
    schema = "part int, task int, w binary, n bigint"

    def average(table: pa.Table) -> pa.Table:
        n = table["n"].to_numpy()
        total = sum(np.frombuffer(w.as_buffer(), dtype=np.float32) * np.float32(k / n.sum()) for w, k in zip(table["w"], n))
        return pa.table({"part": table["part"][:1], "task": table["task"][:1], "w": pa.array([total.tobytes()], pa.binary()), "n": [int(n.sum())]})

    for _ in range(rounds):
        shared = texts.sparkSession.sparkContext.broadcast(flat)

        def step(batches):
            weights = shared.value.copy()
            own = Model.of(weights, share)
            strength, n = np.zeros((2, buckets), dtype=np.float32), 0
            for batch in batches:
                for part in text_slices(batch.column(0), 1 << 20):
                    tokens = Tokens.of(part)
                    own.train(tokens, strength)
                    n += len(tokens.classes)
            if n:
                for i, part in enumerate(np.split(weights, len(weights) // SLICE_WEIGHTS)):
                    yield pa.RecordBatch.from_pylist([{"part": i, "task": TaskContext.get().partitionId(), "w": part.tobytes(), "n": n}], pa.schema([("part", pa.int32()), ("task", pa.int32()), ("w", pa.binary()), ("n", pa.int64())]))

        slices, left = texts.mapInArrow(step, schema), n_tasks
        while left > 1:
            # No task averages more than AVERAGED slices.
            left = -(-left // AVERAGED)
            slices = slices.withColumn("task", F.expr(f"int(task div {AVERAGED})")).groupBy("part", "task").applyInArrow(average, schema)
        rows = slices.collect()  # one row for each part of the weights
        if rows:
            flat = np.concatenate([np.frombuffer(r.w, dtype=np.float32) for r in sorted(rows)])
    return Model.of(flat, share)


ANSWERS = pa.schema([("_packet", pa.int64()), *((c, pa.binary()) for c in ("keys", "owners", "sums", "found"))])


def corpus_counts(keyed: DataFrame, text_total: int) -> DataFrame:
    """Counts of training tokens, answered per text.

    ``keyed`` has ``_key`` (of the text), ``_train`` and ``_text``.  Rows with a key hold a
    text's sum of log10(c + 0.1) and its known tokens, c being a token's training count; rows
    with a cell hold a group's tokens and distinct words in one hash range.
    """
    bits = max(0, int(np.ceil(np.log2(max(text_total, 1) / RANGE_BYTES))))
    packed = ["_range", "_packet", "words", "cells", "index", "owner", "times", "keys", "learn"]

    def send(batches):
        packet = TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for part in text_slices(batch.column(2), 8 << 20):
                keys = batch.column(0).slice(at, len(part)).to_numpy(zero_copy_only=False)
                learn = batch.column(1).slice(at, len(part)).to_numpy(zero_copy_only=False).astype(bool)
                at += len(part)
                packet += 1
                tokens = Tokens.of(part)
                words, first, index = np.unique(tokens.hashes, return_index=True, return_inverse=True)
                owner = np.repeat(np.arange(len(part), dtype=np.int64), tokens.counts)
                pairs, times = np.unique(index * len(part) + owner, return_counts=True)
                index, owner = np.divmod(pairs, len(part))
                place = (words >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(words), dtype=np.int64)
                starts = np.flatnonzero(np.diff(place, prepend=-1))
                word_edges = np.append(starts, len(words)).tolist()
                edges = np.searchsorted(index, word_edges).tolist()
                cells = tokens.cells()[first].astype(np.uint16)
                for r, a, b, lo, hi in zip(place[starts].tolist(), word_edges, word_edges[1:], edges, edges[1:]):
                    data = (words[a:b], cells[a:b], (index[lo:hi] - a).astype(np.uint32), owner[lo:hi].astype(np.uint32), times[lo:hi].astype(np.uint8 if times[lo:hi].max() < 256 else np.uint32), keys, np.packbits(learn))
                    yield pa.RecordBatch.from_arrays([pa.array([r], pa.int32()), pa.array([packet]), *(pa.array([x.tobytes()], pa.binary()) for x in data)], packed)
                    # The packet's first range passes the texts' keys on.
                    keys = keys[:0]

    def unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        index, owner = (np.frombuffer(row[c], dtype=np.uint32) for c in ("index", "owner"))
        return index, owner, np.frombuffer(row["times"], dtype=f"u{len(row['times']) // len(index)}").astype(np.int64)

    def tell(table: pa.Table) -> pa.Table:
        words = np.concatenate([np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in table["words"]])
        cells = np.concatenate([np.frombuffer(x.as_buffer(), dtype=np.uint16) for x in table["cells"]])
        words, first, place = np.unique(words, return_index=True, return_inverse=True)
        cells, count, at = cells[first], np.zeros(len(words), dtype=np.int64), 0
        spots = []
        for i in range(len(table)):
            row = table.slice(i, 1).to_pylist()[0]
            index, owner, times = unpack(row)
            spots.append(place[at:at + len(row["words"]) // 8])
            at += len(spots[-1])
            learn = np.unpackbits(np.frombuffer(row["learn"], dtype=np.uint8))
            count += np.bincount(spots[-1][index], times * learn[owner], len(words)).astype(np.int64)
        value, known = np.log10(count + SMOOTHING), count > 0
        out = []
        for i, spot in enumerate(spots):
            row = table.slice(i, 1).to_pylist()[0]
            index, owner, times = unpack(row)
            owners = np.flatnonzero(np.bincount(owner))
            sums, found = (np.bincount(owner, times * x[spot[index]])[owners] for x in (value, known))
            out.append({"_packet": row["_packet"], "keys": row["keys"], "owners": owners.astype(np.uint32).tobytes(), "sums": sums.tobytes(), "found": found.tobytes()})
        # The groups' totals go along as packet -1.
        out.append({"_packet": -1, "keys": b"", "owners": np.arange(CELLS, dtype=np.uint32).tobytes(), "sums": np.bincount(cells, count, CELLS).tobytes(), "found": np.bincount(cells, known, CELLS).tobytes()})
        return pa.Table.from_pylist(out, ANSWERS)

    def add_up(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        keys = np.frombuffer(b"".join(r["keys"] for r in rows), dtype=np.int64)
        total = np.zeros((2, len(keys)))
        for r in rows:
            total[:, np.frombuffer(r["owners"], dtype=np.uint32)] += np.frombuffer(r["sums"] + r["found"], dtype=np.float64).reshape(2, -1)
        keys, first = np.unique(keys, return_index=True)  # equal texts have equal sums
        return pa.table({"_key": keys, "_cell": pa.nulls(len(keys), pa.int32()), "_sum": total[0][first], "_known": total[1][first].astype(np.int64)})

    def unpack_cells(batches):
        for batch in batches:
            for r in batch.to_pylist():
                sums, found = (np.frombuffer(r[c], dtype=np.float64) for c in ("sums", "found"))
                yield pa.RecordBatch.from_arrays([pa.nulls(CELLS, pa.int64()), pa.array(np.arange(CELLS), pa.int32()), pa.array(sums), pa.array(found.astype(np.int64))], ["_key", "_cell", "_sum", "_known"])

    types = dict.fromkeys(packed, "binary") | {"_range": "int", "_packet": "bigint"}
    sent = keyed.select("_key", "_train", "_text").mapInArrow(send, ", ".join(f"{c} {t}" for c, t in types.items()))
    answers = landed(sent.groupBy("_range").applyInArrow(tell, "_packet bigint, keys binary, owners binary, sums binary, found binary"), "word_sums")
    result = "_key bigint, _cell int, _sum double, _known bigint"
    texts = answers.where("_packet >= 0").groupBy("_packet").applyInArrow(add_up, result)
    return texts.union(answers.where("_packet < 0").mapInArrow(unpack_cells, result))


def score_texts(docs: DataFrame, is_training: Column, text: str = "text", rounds: int = 1) -> tuple[DataFrame, str]:
    """Adds a struct column with ``n_tokens``, ``n_known`` (tokens that occur in training
    texts), ``train_tokens``, ``unigram_score`` and ``score`` (log10 probabilities of the
    text); returns the table and the column's name."""
    own_text = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(F.xxhash64(own_text).alias("_key"), F.coalesce(is_training, F.lit(False)).alias("_train"), own_text.alias("_text"))
    size = keyed.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    counts = landed(corpus_counts(keyed, size), "token_counts")

    # A row for each group of words.
    totals = {r._cell: (r.n, r.v) for r in counts.where("_cell is not null").groupBy("_cell").agg(F.sum("_sum").alias("n"), F.sum("_known").alias("v")).collect()}
    n, v = np.array([totals.get(c, (0, 0)) for c in range(CELLS)], dtype=np.float64).T.reshape(2, CLASSES, GROUPS)
    train_tokens, norm = int(n.sum()), n.sum() + SMOOTHING * (v.sum() + 1)
    share = (n + SMOOTHING * (v + 1)) / norm  # each group has room for an unknown word
    buckets = 1 << int(np.clip(size // BUCKET_BYTES, MIN_BUCKETS, MAX_BUCKETS)).bit_length() - 1
    shared = docs.sparkSession.sparkContext.broadcast(train_model(keyed.where("_train").select("_text"), share, buckets, rounds))

    def gain(texts: pa.Array) -> pa.Array:
        sums, sizes = [np.zeros(0)], [np.zeros(0, dtype=np.int64)]
        for part in text_slices(texts, 1 << 20):
            tokens = Tokens.of(part)
            sums.append(np.add.reduceat(shared.value.gains(tokens), np.cumsum(tokens.counts) - tokens.counts))
            sizes.append(tokens.counts)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(sizes)), pa.array(np.concatenate(sums))], ["n_tokens", "gain"])

    name = fresh_name(docs, "language_score")
    key = fresh_name(docs, "text_key")
    own_key, own_sum, own_known = (fresh_name(docs, c) for c in ("_key", "_sum", "_known"))
    sums = counts.where("_key is not null").groupBy(F.col("_key").alias(own_key)).agg(F.first("_sum").alias(own_sum), F.first("_known").alias(own_known))
    scored = docs.withColumn(key, F.xxhash64(own_text)).withColumn(name, F.arrow_udf(gain, "struct<n_tokens:bigint,gain:double>")(own_text))
    m = F.col(name)
    base = F.col(own_sum) - m.n_tokens * float(np.log10(norm))
    result = F.struct(m.n_tokens.alias("n_tokens"), F.col(own_known).alias("n_known"), F.lit(train_tokens).cast("bigint").alias("train_tokens"), base.alias("unigram_score"), (base + m.gain).alias("score"))
    return scored.select(*docs.columns, key, name).join(sums, F.col(key) == F.col(own_key), "left").select(*docs.columns, result.alias(name)), name
