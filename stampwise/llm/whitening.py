"""Whitening of embeddings: components that don't correlate and have a variance of one.

Many rows of an embedding table are the same vector, because their texts are copies. Each distinct vector is therefore
measured and whitened once, and counts in the fit as often as it occurs (or once, to keep copies from bending the space).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampwise.sources.sinks import write_out

#: Variances below this share of the largest one are rounding errors.
NO_VARIANCE = 1e-12
#: A vector that more than this share of all rows hold is joined by broadcast; there can't be more than 1,000 of them.
FREQUENT = 1 / 1000


@dataclass(frozen=True)
class Whitening:
    """``n`` fitted vectors with the sums ``sums`` by dimension, and the components by falling variance."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    axes: np.ndarray
    identity_error: float


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(rows: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Add up what ``part`` makes of every batch's vectors and weights, first in each task and then over all tasks."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part(_matrix(b.column(0)), b.column(1).to_numpy()) for b in batches if b.num_rows)
        total = next(parts, None)
        if total is not None:
            for own in parts:
                total += own
            yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = rows.mapInArrow(run, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return cells.sort_by("cell")["value"].to_numpy()


def _covariance(rows: DataFrame, n: int, mean: np.ndarray) -> np.ndarray:
    def part(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = vectors - mean
        return (centred * weights[:, None]).T @ centred

    return _total(rows, part, "double").reshape(len(mean), -1) / n


def whiten(vectors: DataFrame, components: int = 32, weighted: bool = True) -> tuple[DataFrame, Whitening | None]:
    """Whiten ``vectors`` (columns ``vec_id`` and ``x``, an array of numbers): rows ``vec_id``, ``x``, ``whitened``.

    ``whitened`` holds up to ``components`` numbers, those of the directions with the most variance first; directions
    without any variance are left out, so equal vectors alone give empty arrays. With ``weighted`` every row counts in
    the fit, else every distinct vector counts once. Rows keep their place in the result however often their vector or
    id occurs, null ids included. Vectors that are null, empty or hold nulls, and those of another length than most, are
    left out. Without any vector the second result, the fitted model, is None.
    """
    vectors = vectors.select("vec_id", "x").where(F.size("x") > 0).where(~F.exists("x", F.isnull))
    distinct = write_out(vectors.groupBy("x").agg(F.count("*").alias("weight")), "distinct-vectors")
    sizes = distinct.groupBy(F.size("x").alias("size")).agg(F.sum("weight").alias("n"), F.count("*").alias("kinds"))
    found = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    if found is None:
        return vectors.withColumn("whitened", F.array().cast("array<double>")), None
    n_rows, n = found.n, found.n if weighted else found.kinds
    distinct = distinct.where(F.size("x") == found["size"])
    fitted = distinct.select("x", (F.col("weight") if weighted else F.lit(1).cast("long")).alias("weight"))

    whole = distinct.schema["x"].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    sums = _total(fitted, lambda x, weights: weights @ x, "long" if whole else "double")
    mean = sums / n
    covariance = _covariance(fitted, n, mean)
    variances, axes = np.linalg.eigh(covariance)
    kept = [k for k in np.argsort(-variances)[:components] if variances[k] > NO_VARIANCE * max(variances[-1], 0)]
    variances, axes = variances[kept], axes[:, kept]
    scaled = axes / np.sqrt(variances)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                whitened = (_matrix(batch.column(0)) - mean) @ scaled
                ends = pa.array(np.arange(batch.num_rows + 1) * len(kept), pa.int32())
                yield batch.append_column("whitened", pa.ListArray.from_arrays(ends, whitened.ravel()))

    row = distinct.withColumn("whitened", F.array().cast("array<double>")).schema
    done = write_out(distinct.mapInArrow(project, row), "whitened-vectors")
    error = 0.0
    if kept:
        weight = F.col("weight") if weighted else F.lit(1).cast("long")
        results = done.select("whitened", weight.alias("weight"))
        centre = _total(results, lambda y, weights: weights @ y, "double") / n
        error = float(np.abs(_covariance(results, n, centre) - np.eye(len(kept))).max())
    model = Whitening(n, sums, variances, variances / np.trace(covariance) if kept else variances, axes, error)
    return _join_back(vectors, done, n_rows), model


def _join_back(vectors: DataFrame, done: DataFrame, n_rows: int) -> DataFrame:
    """Give every row its vector's result. Rows of a very frequent vector stay where they are."""
    frequent = F.col("weight") > n_rows * FREQUENT
    near = vectors.join(F.broadcast(done.where(frequent).drop("weight")), "x", "left")
    rest = near.where(F.col("whitened").isNull()).drop("whitened").join(done.where(~frequent).drop("weight"), "x")
    return near.where(F.col("whitened").isNotNull()).unionByName(rest).select("vec_id", "x", "whitened")
