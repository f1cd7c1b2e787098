"""Near-duplicate vectors by product quantisation.

Vectors are unit length after normalising.  Each belongs to the inverted list of its
nearest coarse centroid and carries short codes of what is left, one for each subspace.  A
vector searches its own list and all lists whose border is within half the greatest distance
of a link: of two linked vectors in different lists, one at least is so near.  In a list, table look-ups of the codes give a distance, which can be off by the code's known
error at most; pairs that may be close enough are compared by exact cosine.

Equal vectors form one class and are searched once.  Only vectors with equal labels are
compared.  The centroids and codes are fitted on at most ``SAMPLE`` classes; all are indexed.

Defined results: a null vector, a zero vector, one with a null or non-finite component and
one with a null label link with nothing; vectors of different length never link; repeated
rows are vectors of their own, linked with each other; other columns are not returned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.blocks import block_pairs, local_components
from cardlake.operators.graph import component_labels
from cardlake.session import landed

SAMPLE = 20_000
LIST_ROWS = 4096
MAX_LISTS = 4096
SUBSPACES = 8
CODES = 256
# Border distances that differ by less are computed again, in the way that is equal everywhere.
ROUNDING = 1e-6


def kmeans(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    rng = np.random.default_rng(5)
    centers = x[rng.choice(len(x), min(k, len(x)), replace=False)].copy()
    for _ in range(rounds):
        nearest = (-2 * x @ centers.T + (centers**2).sum(axis=1)).argmin(axis=1)
        count = np.bincount(nearest, minlength=len(centers))
        for d in range(x.shape[1]):
            total = np.bincount(nearest, x[:, d], len(centers))
            centers[:, d] = np.where(count > 0, total / np.maximum(count, 1), centers[:, d])
    return centers


@dataclass
class Quantiser:
    """Coarse centroids and the codebooks of the residuals' subspaces."""

    centers: np.ndarray
    books: list[np.ndarray]

    @staticmethod
    def fit(x: np.ndarray, lists: int) -> Quantiser:
        centers = kmeans(x, lists)
        rest = x - centers[(-2 * x @ centers.T + (centers**2).sum(axis=1)).argmin(axis=1)]
        return Quantiser(centers, [kmeans(part, CODES) for part in np.array_split(rest, min(SUBSPACES, x.shape[1]), axis=1)])

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each vector's list, codes and code error, and the lists' distances beyond the
        border of its own."""
        square = (x**2).sum(axis=1, keepdims=True) - 2 * x @ self.centers.T + (self.centers**2).sum(axis=1)
        home = square.argmin(axis=1)
        apart = np.linalg.norm(self.centers[home][:, None] - self.centers[None], axis=2)
        own = square[np.arange(len(x)), home]
        beyond = (square - own[:, None]) / np.maximum(2 * apart, 1e-12)
        beyond[np.arange(len(x)), home] = 0
        codes, error = [], np.zeros(len(x))
        for book, part in zip(self.books, np.array_split(x - self.centers[home], len(self.books), axis=1)):
            near = (-2 * part @ book.T + (book**2).sum(axis=1)).argmin(axis=1)
            error += ((part - book[near]) ** 2).sum(axis=1)
            codes.append(near)
        return home, np.stack(codes, axis=1).astype(np.uint8), np.sqrt(error), beyond

    def to_border(self, x: np.ndarray, home: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Each vector's distance from the border between its own and another list; equal for
        equal vectors, whatever others are computed with them."""
        own, far = self.centers[home], self.centers[other]
        across = own - far
        return np.einsum("ij,ij->i", x - (own + far) / 2, across) / np.maximum(np.linalg.norm(across, axis=1), 1e-12)

    def distances(self, queries: np.ndarray, place: int, codes: np.ndarray) -> np.ndarray:
        """Distances of queries to coded members of a list, by table look-up."""
        total = np.zeros((len(queries), len(codes)), dtype=np.float32)
        for s, (book, part) in enumerate(zip(self.books, np.array_split(queries - self.centers[place], len(self.books), axis=1))):
            table = (part**2).sum(axis=1, keepdims=True) - 2 * part @ book.T + (book**2).sum(axis=1)
            total += table.astype(np.float32)[:, codes[:, s]]
        return np.sqrt(np.maximum(total, 0))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as unit rows in double precision."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def link_vectors(vectors: DataFrame, threshold: float, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links`` (other vectors with a cosine of
    ``threshold`` or more), ``component_id`` (the smallest id reachable by links) and
    ``kept`` (whether that is its own)."""
    spark = vectors.sparkSession
    e = F.col(embedding)
    finite = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(e, lambda x: x != 0)
    usable = F.coalesce(F.col(label).isNotNull() & finite, F.lit(False))
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.when(usable, F.xxhash64(F.col(label), e)).alias("_class"), F.col(label).alias("_label"), e.alias("_v"))
    classes = rows.where("_class is not null").groupBy("_class", "_label", "_v").agg(F.count("*").alias("_n"), F.min("vec_id").alias("_first"))
    classes = landed(classes.select("*", F.size("_v").alias("_dim")), "vector_classes")

    sizes = {r._dim: r.n for r in classes.groupBy("_dim").agg(F.count("*").alias("n")).collect()}  # a row for each vector length
    sample = classes.select("_class", "_dim", "_v").orderBy("_class").limit(SAMPLE).toArrow()
    quantisers = {}
    for dim, n in sizes.items():
        own = sample.filter(pa.compute.equal(sample["_dim"], dim))["_v"]
        x = matrix(own) if len(own) else np.eye(1, dim)
        quantisers[dim] = Quantiser.fit(x, max(1, min(MAX_LISTS, n // LIST_ROWS)))
    shared = spark.sparkContext.broadcast(quantisers)
    distance = float(np.sqrt(max(2 - 2 * threshold, 0))) + 1e-6
    reach = distance / 2

    def index(batches):
        for batch in batches:
            dims = batch.column("_dim").to_numpy(zero_copy_only=False)
            for dim in np.unique(dims).tolist():
                part = batch.filter(pa.array(dims == dim))
                x = matrix(part.column("_v"))
                home, codes, error, beyond = shared.value[dim].encode(x)
                i, j = np.nonzero((np.abs(beyond - reach) <= ROUNDING) & (np.arange(beyond.shape[1]) != home[:, None]))
                beyond[i, j] = shared.value[dim].to_border(x[i], home[i], j)
                row, place = np.nonzero((beyond <= reach) | (np.arange(beyond.shape[1]) == home[:, None]))
                at = np.concatenate([np.arange(len(home)), row])
                query = np.arange(len(at)) >= len(home)
                out = part.select(["_class", "_label", "_dim", "_n", "_v"]).take(pa.array(at))
                extra = {"_list": pa.array(np.concatenate([home, place]), pa.int32()), "_home": pa.array(home[at], pa.int32()), "_query": pa.array(query),
                         "_codes": pa.array([c.tobytes() for c in codes], pa.binary()).take(pa.array(at)), "_error": pa.array(error[at])}
                yield pa.RecordBatch.from_arrays([*out.columns, *extra.values()], [*out.schema.names, *extra])

    kind = dict(classes.dtypes)
    schema = f"_class bigint, _label {kind['_label']}, _dim int, _n bigint, _v {kind['_v']}, _list int, _home int, _query boolean, _codes binary, _error double"
    indexed = classes.select("_class", "_label", "_dim", "_n", "_v").mapInArrow(index, schema)
    dealt = block_pairs(indexed, ["_label", "_dim", "_list"], F.col("_query"), F.col("_class"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        is_query = table["_query"].to_numpy()
        queries, members = table.filter(pa.array(is_query)), table.filter(pa.array(~is_query))
        if not len(queries) or not len(members):
            return pa.table({"_class": pa.array([], pa.int64()), "_links": pa.array([], pa.int64()), "_root": pa.array([], pa.int64())})
        quantiser, place = shared.value[table["_dim"][0].as_py()], table["_list"][0].as_py()
        q, m = matrix(queries["_v"]), matrix(members["_v"])
        codes = np.frombuffer(b"".join(members["_codes"].to_pylist()), dtype=np.uint8).reshape(len(m), -1)
        limit = (members["_error"].to_numpy() + distance).astype(np.float32) * 1.0001
        q_id, m_id = queries["_class"].to_numpy(), members["_class"].to_numpy()
        home = queries["_home"].to_numpy()
        cross = home != place
        found = []
        for lo in range(0, len(q), 256):
            near = quantiser.distances(q[lo:lo + 256], place, codes) <= limit
            near &= cross[lo:lo + 256, None] | (q_id[lo:lo + 256, None] < m_id)
            a, b = np.nonzero(near)
            for at in range(0, len(a), 1 << 16):
                i, j = a[at:at + (1 << 16)] + lo, b[at:at + (1 << 16)]
                close = np.einsum("ij,ij->i", q[i], m[j]) >= threshold
                i, j = i[close], j[close]
                # If both vectors search the other's list, the one of the earlier list counts.
                once = (home[i] <= place) | (quantiser.to_border(m[j], np.full(len(j), place), home[i]) > reach)
                found.append((i[once], j[once]))
        i, j = (np.concatenate([f[k] for f in found]) if found else np.zeros(0, dtype=np.int64) for k in (0, 1))
        ids, at = np.unique(np.concatenate([q_id, m_id]), return_inverse=True)
        a, b = at[:len(q)][i], at[len(q):][j]
        links = np.bincount(a, members["_n"].to_numpy()[j], len(ids)) + np.bincount(b, queries["_n"].to_numpy()[i], len(ids))
        linked = np.flatnonzero(links)
        root = local_components(len(ids), a, b)
        return pa.table({"_class": ids[linked], "_links": links[linked].astype(np.int64), "_root": ids[root[linked]]})

    links = dealt.groupBy("_label", "_dim", "_list", "_q", "_m").applyInArrow(compare, "_class bigint, _links bigint, _root bigint")
    links = landed(links, "vector_links")
    components = component_labels(links.select("_class", "_root"))
    grouped = classes.select("_class", "_n", "_first").join(components, F.col("_class") == F.col("node"), "left").withColumn("_component", F.coalesce("component", "_class"))
    grouped = grouped.join(links.groupBy("_class").agg(F.sum("_links").alias("_links")), "_class", "left")
    first = grouped.groupBy("_component").agg(F.min("_first").alias("_id"))
    result = grouped.join(first, "_component").select("_class", (F.coalesce("_links", F.lit(0)) + F.col("_n") - 1).alias("_links"), "_id")
    out = rows.select("vec_id", "_class").join(result, "_class", "left")
    component = F.coalesce("_id", "vec_id")
    return out.select("vec_id", F.coalesce("_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))
