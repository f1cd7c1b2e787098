"""Vector code compression: each vector as a few bytes, the numbers of its nearest codebook
entries.

Components become integers (``SCALE`` times the value, rounded down) and each vector is cut
into consecutive parts.  Every part has a codebook of its own, fitted in rounds: all vectors'
parts are assigned to their nearest entries, then each entry moves to the mean of its parts,
rounded down.  Integers make the result the same on every machine and in any order of rows.

The nearest entry is found in a geometric near-neighbour access tree (GNAT).  A node holds
some split points and, for each split point and each other one's subtree, the range of
distances between them.  The distance from a query to a split point then tells how near a
subtree's entries can be at best, and a subtree that can hold nothing as near as the best
entry so far is left out whole.  These bounds are floating-point numbers, widened so that
rounding never leaves out a subtree; which entry wins is decided by exact integer distances,
and of equally near ones the first wins.

Defined results: vectors that are null, empty, or hold null, infinite or undefined
components are left out, and so are those of another length than the vector with the
smallest id; equal ids stay apart; components so great that squared distances might not fit
64 bits (over 180,000 in vectors of 64) count as the greatest that do; an empty table gives
empty codebooks and no codes; other columns pass through unchanged.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.tables import fresh_name

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4

# Split points of a node; a node of at most twice as many entries has no subtrees.
SPLITS = 16
# Far more than the rounding of any bound, relative to the distances that it is made of.
ROUNDING = 1e-12


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two arrays of integers."""
    reach = int(np.abs(a).max(initial=0)) + int(np.abs(b).max(initial=0))
    if a.shape[1] * reach**2 < 1 << 53:
        # Floating-point numbers hold these sums exactly, and multiply faster.
        a, b = a.astype(np.float64), b.astype(np.float64)
    return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)


class EntryTree:
    """A GNAT over codebook entries; ``numbers`` are their places in the codebook."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None):
        if numbers is None:
            # An entry equal to an earlier one never wins.
            numbers = np.sort(np.unique(entries, axis=0, return_index=True)[1])
            entries = entries[numbers]
        self.children: list[tuple[int, EntryTree]] = []
        if len(entries) <= 2 * SPLITS:
            self.entries, self.numbers = entries, numbers
            return
        # Each further split point is the entry farthest from those chosen.
        chosen = [0]
        nearest = squared_distances(entries, entries[:1])[:, 0]
        while len(chosen) < SPLITS:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, squared_distances(entries, entries[chosen[-1:]])[:, 0])
        chosen = np.sort(chosen)
        self.entries, self.numbers = entries[chosen], numbers[chosen]
        squares = squared_distances(entries, self.entries)
        distances = np.sqrt(squares)
        rest = np.ones(len(entries), dtype=bool)
        rest[chosen] = False
        self.low, self.high = np.zeros((len(chosen), len(chosen))), np.zeros((len(chosen), len(chosen)))
        for j in range(len(chosen)):
            own = rest & (squares.argmin(axis=1) == j)
            if own.any():
                self.low[:, j] = distances[own].min(axis=0) * (1 - ROUNDING)
                self.high[:, j] = distances[own].max(axis=0) * (1 + ROUNDING)
                self.children.append((j, EntryTree(entries[own], numbers[own])))

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each query's nearest entry and its squared distance."""
        best = np.full(len(queries), np.iinfo(np.int64).max)
        number = np.full(len(queries), np.iinfo(np.int64).max)
        self.search(queries, np.arange(len(queries)), best, number)
        return number, best

    def search(self, queries: np.ndarray, rows: np.ndarray, best: np.ndarray, number: np.ndarray) -> None:
        """Improve ``best`` and ``number`` of some rows by the entries of this tree."""
        if not len(rows):
            return
        squares = squared_distances(queries[rows], self.entries)
        first = squares.argmin(axis=1)
        square, found = squares[np.arange(len(rows)), first], self.numbers[first]
        better = (square < best[rows]) | ((square == best[rows]) & (found < number[rows]))
        best[rows[better]], number[rows[better]] = square[better], found[better]
        distance = np.sqrt(squares)
        above, below = distance * (1 + ROUNDING), distance * (1 - ROUNDING)
        # Each query goes to its nearest split point's subtree first: that rules out most others.
        for own in (True, False):
            for j, child in self.children:
                turn = np.flatnonzero((first == j) == own)
                reach = np.sqrt(best[rows[turn]])[:, None] * (1 + ROUNDING)
                near = (below[turn] - self.high[:, j] <= reach) & (self.low[:, j] - above[turn] <= reach)
                child.search(queries, rows[turn[near.all(axis=1)]], best, number)


class Codebooks:
    """One codebook for each part of a vector, as arrays of integers."""

    def __init__(self, books: list[np.ndarray]):
        self.books = books
        self.bounds = np.cumsum([0, *(b.shape[1] for b in books)])

    @property
    def length(self) -> int:
        """The length of the vectors."""
        return int(self.bounds[-1])

    def sha256(self) -> str:
        """A digest of all entries' components, by part, entry and position."""
        return hashlib.sha256(",".join(str(x) for book in self.books for x in book.ravel().tolist()).encode()).hexdigest()

    def parts(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [vectors[:, a:b] for a, b in zip(self.bounds[:-1], self.bounds[1:])]


def whole(vectors: pa.Array, length: int) -> np.ndarray:
    """A column of vectors as rows of integers."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    most = math.isqrt((1 << 61) // length)
    return np.floor(np.clip(values, -most / SCALE, most / SCALE) * SCALE).astype(np.int64)


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def moved(vectors: DataFrame, vector: str, codebooks: Codebooks) -> Codebooks:
    """The codebooks after one round: each entry is the mean of the parts nearest to it.
    Every task sends one row of sums for each entry that it met."""
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)
    width = max(b.shape[1] for b in codebooks.books)
    sums = [f"sum_{k}" for k in range(width)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        trees = [EntryTree(b) for b in own.books]
        totals = [np.zeros((len(b), width + 1), dtype=np.int64) for b in own.books]
        for batch in batches:
            for tree, total, part in zip(trees, totals, own.parts(whole(batch.column(0), own.length))):
                number, _ = tree.nearest(part)
                np.add.at(total[:, 1:part.shape[1] + 1], number, part)
                total[:, 0] += np.bincount(number, minlength=len(total))
        for p, total in enumerate(totals):
            met = np.flatnonzero(total[:, 0])
            columns = [np.full(len(met), p), met, *total[met].T]
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], ["part", "entry", "n", *sums])

    schema = ", ".join(f"{c} bigint" for c in ["part", "entry", "n", *sums])
    added = vectors.select(vector).mapInArrow(add_up, schema).groupBy("part", "entry").agg(*(F.sum(c).alias(c) for c in ["n", *sums]))
    books = [b.copy() for b in codebooks.books]
    for row in added.collect():  # at most one row for each entry
        book = books[row.part]
        book[row.entry] = np.array(row[3:3 + book.shape[1]], dtype=np.int64) // row.n
    return Codebooks(books)


def fit_codebooks(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks of up to 256 entries, fitted to all usable vectors and starting from those
    with the smallest ids.  If the length doesn't divide evenly, the first parts are longer."""
    kept = vectors.where(usable(F.col(vector))).select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    order = [F.col("vec_id").asc_nulls_last(), "vector"]
    first = kept.orderBy(*order).first()
    if first is None:
        return Codebooks([np.zeros((0, 0), dtype=np.int64)] * parts)
    length = len(first.vector)
    kept = kept.where(F.size("vector") == length)
    start = pa.array([r.vector for r in kept.orderBy(*order).limit(entries).collect()], pa.list_(pa.float64()))
    codebooks = Codebooks(np.array_split(whole(start, length), parts, axis=1))
    for _ in range(rounds):
        codebooks = moved(kept, "vector", codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: Codebooks, vector: str = "embedding") -> tuple[DataFrame, str]:
    """The usable vectors' rows with a struct column: ``code``, a byte for each part's entry,
    and ``error``, the squared distance to the entries.  Returns the table and the column's
    name."""
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)

    @F.arrow_udf("struct<code:binary,error:bigint>")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared.value
        trees = [EntryTree(b) for b in own.books]
        for column in columns:
            found = [tree.nearest(part) for tree, part in zip(trees, own.parts(whole(column, own.length)))]
            codes = np.stack([number for number, _ in found], axis=1).astype(np.uint8)
            errors = sum(square for _, square in found)
            yield pa.StructArray.from_arrays([pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors, pa.int64())], ["code", "error"])

    name = fresh_name(vectors, "compressed")
    kept = vectors.where(usable(F.col(vector)) & (F.size(vector) == codebooks.length))
    return kept.withColumn(name, encode(F.col(vector))), name
