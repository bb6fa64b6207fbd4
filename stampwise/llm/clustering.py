"""Lloyd's clustering of vectors of whole numbers, with the dimensions dealt to shards.

The vectors lie in the work folder as blocks of columns, one folder for each block. A task that reads such a block needs
only its slice of the centroids. It measures the squared distances over its own dimensions; the distances of all blocks
are added by groups of vectors, and the smallest sum names the cluster. Each block then works out its own slice of the new
centroids. All numbers are whole, so that the result is exact and the same in every run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stampwise.session import new_output_path
from stampwise.sources.sinks import write_out

#: Vectors whose distances travel together.
GROUP_ROWS = 2048
LONGS, INTS = T.ArrayType(T.LongType()), T.ArrayType(T.IntegerType())
#: Components from here on could overflow a distance; such vectors are left out.
TOO_LARGE = 1 << 27


def _schema(vectors_or_blocks: DataFrame, **columns: T.DataType) -> T.StructType:
    """``group`` and ``ids``, of the type that the given ids have, and further ``columns``. All may be null."""
    known = vectors_or_blocks.schema
    ids = known["ids"].dataType if "ids" in known.names else T.ArrayType(known["vec_id"].dataType)
    return T.StructType([T.StructField(name, kind) for name, kind in {"group": T.LongType(), "ids": ids, **columns}.items()])


def _lists(rows: np.ndarray) -> pa.Array:
    """One list for each row of a matrix."""
    rows = np.ascontiguousarray(rows)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def _cut(vectors: DataFrame, dims: int, block_dims: int) -> DataFrame:
    """Blocks of columns: ``group``, ``block``, ``x`` (all numbers of the group in these dimensions) and ``ids``.

    Only block 0 holds the ids. Numbers of groups are unique, because only one attempt of each task is kept.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, GROUP_ROWS):
                part = batch.slice(start, GROUP_ROWS)
                matrix = part.column(1).flatten().to_numpy().reshape(-1, dims)
                ids = pa.ListArray.from_arrays([0, part.num_rows], part.column(0))
                for block, left in enumerate(range(0, dims, block_dims)):
                    own = _lists(matrix[:, left : left + block_dims].reshape(1, -1))
                    yield pa.record_batch([[group], ids if not block else pa.nulls(1, ids.type), own, pa.array([block], pa.int32())], row.names)
                group += 1

    row = _schema(vectors, x=LONGS, block=T.IntegerType())
    path = new_output_path(vectors.sparkSession, "column-blocks")
    vectors.mapInArrow(run, row).write.partitionBy("block").parquet(path)
    return vectors.sparkSession.read.schema(row).parquet(path)


def _assign(blocks: DataFrame, centroids: np.ndarray, block_dims: int) -> DataFrame:
    """The nearest centroid of every vector: ``group``, and the lists ``ids``, ``cluster`` and ``distance``."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, block in enumerate(batch.column("block").to_pylist()):
                own = centroids[:, block * block_dims : (block + 1) * block_dims]
                rows = batch.column("x")[k].values.to_numpy().reshape(-1, own.shape[1])
                part = (rows * rows).sum(1)[:, None] - 2 * (rows @ own.T) + (own * own).sum(1)
                yield pa.record_batch([batch.column("group")[k : k + 1], batch.column("ids")[k : k + 1], _lists(part.reshape(1, -1))], ["group", "ids", "distance"])

    def nearest(parts: pa.Table) -> pa.Table:
        total = sum(part.values.to_numpy() for part in parts["distance"]).reshape(-1, len(centroids))
        cluster = total.argmin(1)  # the first of equals
        ids = parts.filter(parts["ids"].is_valid())
        return pa.table([ids["group"], ids["ids"], _lists(cluster.reshape(1, -1).astype(np.int32)), _lists(total.min(1).reshape(1, -1))], ["group", "ids", "cluster", "distance"])

    parts = blocks.select("group", "block", "ids", "x").mapInArrow(measure, _schema(blocks, distance=LONGS))
    return parts.groupBy("group").applyInArrow(nearest, _schema(blocks, cluster=INTS, distance=LONGS))


def _move(blocks: DataFrame, assigned: DataFrame, centroids: np.ndarray, block_dims: int) -> np.ndarray:
    """Each block's slice of the new centroids: the mean of their vectors, rounded down. Empty clusters stay."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, block in enumerate(batch.column("block").to_pylist()):
                cluster = batch.column("cluster")[k].values.to_numpy()
                rows = batch.column("x")[k].values.to_numpy().reshape(len(cluster), -1)
                order = np.argsort(cluster, kind="stable")
                own, starts, counts = np.unique(cluster[order], return_index=True, return_counts=True)
                sums, width = np.add.reduceat(rows[order], starts), rows.shape[1]
                dims = np.tile(np.arange(width) + block * block_dims, len(own))
                yield pa.record_batch([np.repeat(own, width), dims, sums.ravel(), np.repeat(counts, width)], ["cluster", "dim", "total", "n"])

    joined = blocks.select("group", "block", "x").join(assigned.select("group", "cluster"), "group")
    cells = joined.select("block", "x", "cluster").mapInArrow(add, "cluster int, dim long, total long, n long").groupBy("cluster", "dim")
    cells = cells.agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    moved = cells.select("cluster", "dim", F.expr("(total - pmod(total, n)) div n").alias("mean")).toArrow()
    centroids = centroids.copy()
    centroids[moved["cluster"].to_numpy(), moved["dim"].to_numpy()] = moved["mean"].to_numpy()
    return centroids


def cluster_vectors(vectors: DataFrame, clusters: int = 40, turns: int = 5, seed: int = 2, block_dims: int = 32) -> tuple[DataFrame, DataFrame]:
    """Cluster ``vectors`` (columns ``vec_id`` and ``x``, arrays of whole numbers of one length).

    The first centroids are the vectors whose ids, behind the seed, have the smallest SHA-256. Each turn assigns every
    vector to the nearest centroid (the smaller number of equals) and moves the centroids; at last all are assigned once
    more. Returns ``vec_id``, ``cluster``, ``distance`` (squared) for every row, and ``cluster``, ``centroid``.

    Fewer vectors than ``clusters`` give as many centroids as there are vectors. Repeated vectors and ids are rows of
    their own; null ids come last among the first centroids. Null and empty vectors, those that hold nulls or numbers
    beyond 2^27, and other columns are left out. An empty table gives two empty ones.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", F.col("x").cast("array<long>").alias("x")).where(F.size("x") > 0)
    vectors = vectors.where(F.forall("x", lambda c: F.coalesce(F.abs(c) < TOO_LARGE, F.lit(False))))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(drawn.asc_nulls_last(), "x").select("x").limit(clusters).toArrow()["x"].to_pylist()
    if not first:
        none = vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0)
        return none, spark.createDataFrame([], "cluster int, centroid array<long>")
    centroids = np.array(first, np.int64)
    blocks = _cut(vectors, centroids.shape[1], block_dims)
    for _ in range(turns):
        centroids = _move(blocks, _assign(blocks, centroids, block_dims), centroids, block_dims)
    assigned = write_out(_assign(blocks, centroids, block_dims), "clusters")
    row = F.inline(F.arrays_zip(F.col("ids").alias("vec_id"), "cluster", "distance"))
    return assigned.select(row), spark.createDataFrame(list(enumerate(centroids.tolist())), "cluster int, centroid array<long>")
