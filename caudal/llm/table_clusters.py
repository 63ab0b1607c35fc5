"""Centroid clustering of vectors in exact integer arithmetic.

Components are rounded down to a grid of integers, so few different values occur in each
dimension. In every round, each task tabulates the squared difference between the values
that occur in its rows and every centroid, one small table a dimension; the distance of a
vector is then a sum of table entries. Results don't depend on how the rows are partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caudal.llm.frames import col, without

SLICE_ROWS = 4096
LARGEST = 1 << 20
LONG_MAX = (1 << 63) - 1
ADDED = ("cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector (ties: the smallest number) and the
    squared distance to it."""
    distances = np.zeros((len(centroids), len(vectors)), np.int64)
    for values, of_centroids in zip(vectors.T, centroids.T):
        occurring, codes = np.unique(values, return_inverse=True)
        table = (of_centroids[:, None] - occurring) ** 2
        distances += table[:, codes]
    return distances.argmin(0), distances.min(0)


def _grid(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down."""
    whole = lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))
    return F.transform(vector, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), whole(x))).cast("int"))


def _usable(vector: Column, size: int) -> Column:
    """Whether a vector has ``size`` components, all of them numbers."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return (F.size(vector) == size) & ~F.exists(vector, odd)


def _slices(batches: Iterator[pa.RecordBatch], grid: str, size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(at, SLICE_ROWS)
            yield part, part.column(grid).flatten().to_numpy().astype(np.int64).reshape(-1, size)


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the rounded-down mean of the vectors nearest to it."""
    k, size = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for _, vectors in _slices(batches, "_grid", size):
            cluster, _ = nearest(vectors, centroids)
            np.add.at(sums, cluster, vectors)
            counts += np.bincount(cluster, minlength=k)
        yield pa.RecordBatch.from_arrays([pa.array(range(k), pa.int32()), pa.array(counts), pa.array(list(sums))], ["cluster", "n", "sums"])

    sums = points.select("_grid").mapInArrow(add_up, "cluster int, n long, sums array<long>").groupBy("cluster").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(size)]).alias("sums")
    )
    moved = centroids.copy()
    for row in sums.where("n > 0").collect():
        moved[row.cluster] = np.array(row.sums, np.int64) // row.n
    return moved


def cluster_vectors(
    df: DataFrame, vector: str = "embedding", key: str = "vec_id",
    size: int = 64, k: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1,
) -> DataFrame:
    """Rows of ``df`` with their ``cluster``, the squared ``distance`` to its centroid, that
    distance summed over the cluster (``cluster_inertia``) and over all rows (``inertia``),
    and ``centroid_sha256``, a digest of the final centroid.

    Rows whose vector is NULL, has another length than ``size``, or holds a component that is
    NULL or not finite are left out. Components beyond 2**20 after scaling count as 2**20, so
    that distances fit 64 bits; sums beyond 64 bits stop at the largest value. The first
    centroids are the ``k`` vectors whose ``key`` has the smallest SHA-256 of ``seed:key``
    (rows without a key last, repeated keys by their components); fewer rows give fewer
    clusters, and an empty table gives no rows. Columns of ``df`` with the names of the added
    ones are replaced. ``df`` is read once a round and three times more; only centroids and
    per-cluster sums reach the driver.
    """
    kept = without(df, ADDED)
    points = kept.where(_usable(col(vector), size)).withColumn("_grid", _grid(col(vector), scale))
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), col(key).cast("string")), 256)
    first = points.select(rank.alias("rank"), "_grid").orderBy(F.asc_nulls_last("rank"), "_grid").limit(k).collect()
    if not first:
        types = ["int", "long", "long", "long", "string"]
        return points.drop("_grid").select("*", *[F.lit(None).cast(t).alias(a) for a, t in zip(ADDED, types)])
    centroids = np.array([row["_grid"] for row in first], np.int64)
    for _ in range(rounds):
        centroids = _moved(points, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, vectors in _slices(batches, "_grid", size):
            cluster, distance = nearest(vectors, centroids)
            columns = {name: c for name, c in zip(part.schema.names, part.columns) if name != "_grid"}
            columns |= {"cluster": pa.array(cluster.astype(np.int32)), "distance": pa.array(distance)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    def assigned(rows: DataFrame) -> DataFrame:
        added = [T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())]
        return rows.mapInArrow(assign, T.StructType([f for f in rows.schema.fields if f.name != "_grid"] + added))

    sums = assigned(points.select("_grid")).groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect()
    inertia = {row.cluster: int(row["sum"]) for row in sums}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = df.sparkSession.createDataFrame(
        [(c, min(LONG_MAX, inertia.get(c, 0)), min(LONG_MAX, sum(inertia.values())), d) for c, d in enumerate(digests)],
        "_of int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned(points).join(F.broadcast(clusters), F.col("cluster") == F.col("_of")).drop("_of")
