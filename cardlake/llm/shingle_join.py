"""Near-duplicate documents: an exact Jaccard join on word shingles by signature trees.

A document is the set of its word windows ("shingles").  Documents with equal sets form one
class.  The join narrows the classes down in steps that never lose a pair:

1. A class with more unshared shingles than the similarity allows has no partner.  Every
   shingle is sent, packed to four bytes, to the task that owns its hash range, which
   tells the shared ones.
2. In any common order, two similar sets share one of their first shingles.  Rare ones come
   first, so that passages that many texts share bring few together.  Classes that share
   one go to the same cluster, in one edge per class, not one per pair.
3. In a cluster, signature trees find candidates.  A node holds the OR of the token bitmaps
   below it and the range of the set sizes.  Two trees are walked together, and a pair of
   nodes is dropped when no two sets below them can overlap enough.  Candidates are verified
   exactly, unless they are connected already.

Large clusters are split into blocks, and every pair of blocks is a task of its own.

Defined results: a text with fewer words than a shingle has one shingle, its whole
sequence; a null text or one without words has none and links with nothing; repeated rows
are equal documents; other columns pass through unchanged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.blocks import block_pairs, local_components
from cardlake.llm.quality_rules import text_slices
from cardlake.llm.tables import fresh_name, where_in
from cardlake.llm.words import mix, shingles, split_words
from cardlake.operators.graph import component_labels
from cardlake.session import landed

RANGE_SHINGLES = 1_000_000
# Smaller blocks than usual, as the sets of long texts are large.
BLOCK_CLASSES = 1024
FANOUT = 8
# Shingles are counted by hash in 2 ** 20 groups.
GROUP_BITS = 20


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct shingles of all texts in a row, the number of each text's, and a
    fingerprint of each set."""
    flat, counts, prints = [], [], []
    for part in text_slices(texts):
        words = split_words(part)
        h, text = shingles(words, words.hashes(fold_case=True), size)
        order = np.lexsort((h, text))
        h, text = h[order], text[order]
        first = np.ones(len(h), dtype=bool)
        first[1:] = (h[1:] != h[:-1]) | (text[1:] != text[:-1])
        h, text = h[first], text[first]
        count = np.bincount(text, minlength=len(part))
        total = np.concatenate([[np.uint64(0)], np.cumsum(mix(h ^ np.uint64(0xA5A5A5A5)), dtype=np.uint64)])
        ends = np.cumsum(count)
        flat.append(h)
        counts.append(count)
        prints.append(mix(total[ends] - total[ends - count] + count.astype(np.uint64)))
    if not flat:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    return np.concatenate(flat), np.concatenate(counts), np.concatenate(prints)


def shared_shingles(docs: DataFrame, text: str, size: int, total: int) -> DataFrame:
    """For each class, how many of its shingles other classes have as well (``_shared``)."""
    bits = max(0, int(np.ceil(np.log2(max(total, 1) / RANGE_SHINGLES))))

    def send(batches):
        for batch in batches:
            h, count, prints = shingle_sets(batch.column(0), size)
            classes, first = np.unique(prints, return_index=True)
            keep = np.zeros(len(count), dtype=bool)
            keep[first] = count[first] > 0
            h = h[np.repeat(keep, count)]
            classes, count = prints[keep].view(np.int64), count[keep]
            owner = np.repeat(np.arange(len(count)), count)
            place = (h >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(h), dtype=np.int64)
            value = (h >> np.uint64(32 - bits)).astype(np.uint32)
            order = np.argsort(place, kind="stable")
            value, owner, place = value[order], owner[order], place[order]
            edges = np.concatenate([np.flatnonzero(np.diff(place, prepend=-1)), [len(place)]])
            for lo, hi in zip(edges[:-1].tolist(), edges[1:].tolist()):
                own, n = np.unique(owner[lo:hi], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([place[lo]], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in (value[lo:hi], classes[own], n.astype(np.int32)))],
                    ["_range", "values", "classes", "counts"],
                )

    def tell(table: pa.Table) -> pa.Table:
        parts = [[np.frombuffer(x.as_buffer(), dtype=t) for x in table[c]] for c, t in (("values", np.uint32), ("classes", np.int64), ("counts", np.int32))]
        values, classes, counts = map(np.concatenate, parts)
        # Copies of a class in other batches say nothing new.
        _, first = np.unique(classes, return_index=True)
        keep = np.zeros(len(classes), dtype=bool)
        keep[first] = True
        values, owner = values[np.repeat(keep, counts)], np.repeat(np.arange(keep.sum()), counts[keep])
        order = np.argsort(values)
        same = values[order][1:] == values[order][:-1]
        shared = np.zeros(len(values), dtype=bool)
        shared[order[1:][same]] = True
        shared[order[:-1][same]] = True
        n = np.bincount(owner[shared], minlength=int(keep.sum()))
        return pa.table({"_class": classes[keep][n > 0], "_shared": n[n > 0].astype(np.int64)})

    sent = docs.select(text).mapInArrow(send, "_range int, values binary, classes binary, counts binary")
    return sent.groupBy("_range").applyInArrow(tell, "_class bigint, _shared bigint").groupBy("_class").agg(F.sum("_shared").alias("_shared"))


class SignatureTree:
    """Token bitmaps of sets, OR-combined level by level, with size ranges."""

    def __init__(self, flat: np.ndarray, counts: np.ndarray, bits: int):
        self.order = np.argsort(counts, kind="stable")
        words = bits // 64
        at = (mix(flat) & np.uint64(bits - 1)).astype(np.int64)
        cells = np.zeros((len(counts), bits), dtype=bool) if len(counts) * bits <= 1 << 24 else None
        owner = np.repeat(np.arange(len(counts)), counts)
        if cells is not None:
            cells[owner, at] = True
            maps = np.packbits(cells, axis=1, bitorder="little").view(np.uint64)
        else:
            maps = np.zeros((len(counts), words), dtype=np.uint64)
            np.bitwise_or.at(maps, (owner, at >> 6), np.uint64(1) << (at & 63).astype(np.uint64))
        maps, sizes = maps[self.order], counts[self.order]
        slack = sizes - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
        self.levels = [(maps, sizes, sizes, slack)]
        while len(maps) > 1:
            starts = np.arange(0, len(maps), FANOUT)
            maps = np.bitwise_or.reduceat(maps, starts, axis=0)
            _, least, most, slack = self.levels[-1]
            self.levels.append((maps, np.minimum.reduceat(least, starts), np.maximum.reduceat(most, starts), np.maximum.reduceat(slack, starts)))

    def candidates(self, other: SignatureTree, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of sets, one of each tree, whose overlap can reach the similarity."""
        high = max(len(self.levels), len(other.levels)) - 1
        a = b = np.zeros(1, dtype=np.int64)
        for level in range(high, -1, -1):
            one, two = self.levels[min(level, len(self.levels) - 1)], other.levels[min(level, len(other.levels) - 1)]
            if level < high:
                a, b = self._children(a, b, level, len(one[0]), len(self.levels), len(two[0]), len(other.levels))
            fits = (100 * one[2][a] >= percent * two[1][b]) & (100 * two[2][b] >= percent * one[1][a])
            a, b = a[fits], b[fits]
            keep = [np.zeros(0, dtype=bool)]
            for i in range(0, len(a), 1 << 14):
                x, y = a[i:i + (1 << 14)], b[i:i + (1 << 14)]
                overlap = np.bitwise_count(one[0][x] & two[0][y]).sum(axis=1, dtype=np.int64) + np.minimum(one[3][x], two[3][y])
                keep.append((100 + percent) * overlap >= percent * (one[1][x] + two[1][y]))
            keep = np.concatenate(keep)
            a, b = a[keep], b[keep]
        return self.order[a], other.order[b]

    @staticmethod
    def _children(a, b, level, n_a, high_a, n_b, high_b):
        """All pairs of children; a tree that is lower stays at its root."""
        step_a, step_b = (FANOUT if level < high - 1 else 1 for high in (high_a, high_b))
        i, j = (x.reshape(-1) for x in np.meshgrid(np.arange(step_a), np.arange(step_b), indexing="ij"))
        a, b = (a[:, None] * step_a + i).reshape(-1), (b[:, None] * step_b + j).reshape(-1)
        there = (a < n_a) & (b < n_b)
        return a[there], b[there]


def connected_sets(flat: np.ndarray, counts: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Components of sets under exact similarity among the candidate pairs a-b.  From a set
    that has been reached, only sets that haven't are compared."""
    n = len(counts)
    _, token = np.unique(flat, return_inverse=True)
    ends = np.cumsum(counts)
    near = np.zeros((n, n), dtype=bool)
    near[a, b] = near[b, a] = True
    mark = np.zeros(int(token.max(initial=-1)) + 1, dtype=bool)
    label = np.full(n, -1)
    for start in range(n):
        if label[start] >= 0:
            continue
        label[start], stack = start, [start]
        while stack:
            at = stack.pop()
            rest = np.flatnonzero(near[at] & (label < 0))
            if not len(rest):
                continue
            own = token[ends[at] - counts[at]:ends[at]]
            mark[own] = True
            size = counts[rest]
            where = np.repeat(ends[rest] - np.cumsum(size), size) + np.arange(size.sum())
            common = np.add.reduceat(mark[token[where]].astype(np.int64), np.cumsum(size) - size)
            mark[own] = False
            linked = rest[100 * common >= percent * (size + counts[at] - common)]
            label[linked] = start
            stack += linked.tolist()
    return label


def unpacked(values: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in values]


def shingle_levels(sets: DataFrame) -> np.ndarray:
    """For each group of shingle hashes, how frequent its shingles are in the packed sets, on
    a logarithmic scale."""

    def groups(values: pa.Array) -> pa.Array:
        return pa.array([(x >> np.uint64(64 - GROUP_BITS)).astype(np.int32) for x in unpacked(values)], pa.list_(pa.int32()))

    found = sets.select(F.explode(F.arrow_udf(groups, "array<int>")("_set")).alias("_group"))
    counts = found.groupBy("_group").agg(F.count("*").alias("_n")).toArrow()
    levels = np.zeros(1 << GROUP_BITS, dtype=np.uint8)
    levels[counts["_group"].to_numpy()] = 4 * np.log2(counts["_n"].to_numpy())
    return levels


def by_rarity(shingles: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Sorted shingles in an order that all sets share, those of rare groups first."""
    return shingles[np.argsort(levels[shingles >> np.uint64(64 - GROUP_BITS)], kind="stable")]


def similar_classes(sets: DataFrame, percent: int) -> DataFrame:
    """Components of the classes in ``sets`` (``_class``, ``_n`` and the packed ``_set``):
    ``node`` and ``component``."""

    levels = shingle_levels(sets)

    def rarest(values: pa.Array) -> pa.Array:
        # Of n shingles, a similar set misses at most n - ceil(n * percent / 100).
        return pa.array([by_rarity(x, levels)[:len(x) - -(-len(x) * percent // 100) + 1].view(np.int64) for x in unpacked(values)], pa.list_(pa.int64()))

    low = landed(sets.select("_class", F.explode(F.arrow_udf(rarest, "array<bigint>")("_set")).alias("_low")), "rare_shingles")
    first = low.groupBy("_low").agg(F.min("_class").alias("_first"), F.max("_class").alias("_last")).where("_first != _last")
    clusters = component_labels(low.join(first, "_low").select("_class", "_first").distinct())
    grouped = sets.join(clusters, F.col("_class") == F.col("node")).select("_class", "_set", F.col("component").alias("_cluster"))
    both = grouped.withColumn("_query", F.explode(F.array(F.lit(True), F.lit(False))))

    def compare(table: pa.Table) -> pa.Table:
        query = table["_query"].to_numpy()
        ids = table["_class"].to_numpy()
        sets_ = unpacked(table["_set"])
        counts = np.array([len(x) for x in sets_])
        bits = 1 << min(max(int(np.ceil(np.log2(2 * counts.max()))), 8), 15)
        rows = [np.flatnonzero(query), np.flatnonzero(~query)]
        if not len(rows[0]) or not len(rows[1]):
            return pa.table({"_class": pa.array([], pa.int64()), "_root": pa.array([], pa.int64())})
        trees = [SignatureTree(np.concatenate([sets_[i] for i in own]), counts[own], bits) for own in rows]
        a, b = trees[0].candidates(trees[1], percent)
        a, b = rows[0][a], rows[1][b]
        a, b = a[ids[a] < ids[b]], b[ids[a] < ids[b]]
        nodes, first, at = np.unique(ids, return_index=True, return_inverse=True)
        label = connected_sets(np.concatenate([sets_[i] for i in first]), counts[first], at[a], at[b], percent)
        moved = np.flatnonzero(label != np.arange(len(nodes)))
        return pa.table({"_class": nodes[moved], "_root": nodes[label[moved]]})

    dealt = block_pairs(both, ["_cluster"], F.col("_query"), F.col("_class"), BLOCK_CLASSES)
    return component_labels(dealt.groupBy("_cluster", "_q", "_m").applyInArrow(compare, "_class bigint, _root bigint"))


def with_class(docs: DataFrame, text: str, name: str, size: int) -> DataFrame:
    """Adds a struct of the number of shingles and the class (null without shingles)."""

    def describe(texts: pa.Array) -> pa.Array:
        counts, prints = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)]
        for part in text_slices(texts):
            _, count, own = shingle_sets(part, size)
            counts.append(count)
            prints.append(own)
        count = np.concatenate(counts)
        own = pa.array(np.concatenate(prints).view(np.int64), mask=count == 0)
        return pa.StructArray.from_arrays([pa.array(count), own], ["n_shingles", "class"])

    return docs.withColumn(name, F.arrow_udf(describe, "struct<n_shingles:bigint,class:bigint>")(F.col(text)))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Documents linked by a similarity of ``percent`` or more, directly or through others.

    Returns two tables: a row for each document (``doc_id``, ``n_shingles``, ``_class``), and
    a row for each class that is linked to others (``node``, ``component``).
    """
    described = with_class(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("_text")), "_text", "_set", size)
    rows = landed(described.select("doc_id", F.xxhash64("_text").alias("_key"), "_set.n_shingles", F.col("_set.class").alias("_class")), "document_classes")
    total = rows.agg(F.sum("n_shingles")).first()[0] or 0
    classes = rows.where("_class is not null").groupBy("_class").agg(F.min("_key").alias("_key"), F.first("n_shingles").alias("_n"))
    shared = shared_shingles(docs, text, size, total)
    left = landed(classes.join(shared, "_class").where(100 * F.col("_shared") >= percent * F.col("_n")).select("_key"), "documents_with_partners")

    def pack(texts: pa.Array) -> pa.Array:
        packed, prints = [], [np.zeros(0, dtype=np.uint64)]
        for part in text_slices(texts):
            flat, count, own = shingle_sets(part, size)
            ends = np.cumsum(count)
            packed += [flat[a:b].tobytes() for a, b in zip((ends - count).tolist(), ends.tolist())]
            prints.append(own)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(prints).view(np.int64)), pa.array(packed, pa.binary())], ["_class", "_set"])

    keyed = docs.select(F.col(text).alias("_text")).withColumn("_key", F.xxhash64("_text"))
    texts = where_in(keyed, left, "_key").groupBy("_key").agg(F.first("_text").alias("_text"))
    sets = landed(texts.select(F.arrow_udf(pack, "struct<_class:bigint,_set:binary>")("_text").alias("s")).select("s.*"), "shingle_sets")
    return rows, similar_classes(sets, percent)


def document_groups(docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    of its group of near duplicates."""
    rows, links = near_duplicates(docs, size, percent, doc_id, text)
    grouped = rows.join(links, F.col("_class") == F.col("node"), "left").withColumn("_group", F.coalesce("component", "_class"))
    first = grouped.where("_group is not null").groupBy("_group").agg(F.min("doc_id").alias("_first"))
    return grouped.join(first, "_group", "left").select("doc_id", "n_shingles", F.coalesce("_first", "doc_id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near duplicates, and of each group the one with the smallest
    id.  Documents without words have no duplicates and stay."""
    rows, links = near_duplicates(docs, size, percent, doc_id, text)
    grouped = rows.join(links, F.col("_class") == F.col("node"), "left").select("doc_id", "_class", F.coalesce("component", "_class").alias("_group"))
    sizes = grouped.where("_group is not null").groupBy("_group").agg(F.count("*").alias("_docs"), F.min("doc_id").alias("_first"))
    groups = grouped.select("_class", "_group").distinct().join(sizes.where("_docs > 1"), "_group")
    groups = landed(groups.select(F.col("_class").alias("_in"), "_group", "_first"), "document_groups")

    name = fresh_name(docs, "near")
    key, group, first, place = (fresh_name(docs, c) for c in ("_in", "_group", "_first", "_place"))
    groups = groups.toDF(key, group, first)
    own = with_class(docs, text, name, size).withColumn(key, F.col(name)["class"])
    many = where_in(own, groups.select(key), key)
    alone = where_in(own, groups.select(key), key, keep=False)
    firsts = many.join(groups, key).where(F.col(doc_id).eqNullSafe(F.col(first)))
    one = firsts.withColumn(place, F.row_number().over(Window.partitionBy(group).orderBy(F.xxhash64(F.col(text))))).where(F.col(place) == 1)
    return alone.select(*docs.columns).union(one.select(*docs.columns))
