"""Embedding whitening by the covariance of the distinct vectors.

Entries are first put on a grid of whole steps, so that equal vectors meet.
Each distinct vector counts once, or as often as it occurs, in the covariance.
Blocks of centred vectors are multiplied in the tasks and only the sums travel.
Every distinct vector is whitened once and joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import WorkTables
from .tables import join_groups, read

STEPS, COMPONENTS = 256, 4

#: Share of the total variance below which a component counts as constant.
NOTHING = 1e-14

RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def is_finite(vector: Column) -> Column:
    """Whether the vector and all its entries are neither null, NaN nor infinite."""
    finite = lambda entry: F.coalesce(F.abs(entry.cast("double")) < float("inf"), F.lit(False))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """Arrays of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(vectors: DataFrame, sums: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Add up a function of the vectors ``x`` and their weights ``w`` over all tasks.

    The tasks' sums are added in Spark; the driver gets one number per entry.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = None
        for batch in batches:
            if batch.num_rows:
                part = sums(matrix(batch.column(0)), batch.column(1).to_numpy()).ravel()
                whole = part if whole is None else whole + part
        if whole is not None:
            yield pa.RecordBatch.from_arrays([pa.array([whole])], names=["part"])

    parts = vectors.select("x", "w").mapInArrow(run, f"part array<{kind}>")
    rows = parts.select(F.posexplode("part").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([value for _, value in sorted(rows.collect())])


def covariance(vectors: DataFrame, kind: str = "double") -> tuple[int, np.ndarray, np.ndarray]:
    """Total weight, weighted sums and covariance of the vectors, which are centred before they are multiplied."""
    sums = summed(vectors, lambda x, w: np.append(w[:, None] * x, w[:, None], axis=1).sum(0), kind)
    n, sums = int(sums[-1]), sums[:-1]
    mean = sums / n

    def product(x: np.ndarray, w: np.ndarray) -> np.ndarray:
        centred = x - mean
        return (centred * w[:, None]).T @ centred

    return n, sums, summed(vectors, product, "double").reshape(len(mean), -1) / n


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Sum of (n*x - sums)**2 of each row, exact; null where it is too large for a long."""
    rough = ((n * x.astype(float) - sums) ** 2).sum(1)
    # Whole numbers wrap around, so a sum that fits in the end is exact.
    with np.errstate(over="ignore"):
        exact = ((n * x - sums) ** 2).sum(1)
    return [own if about < 2.0 ** 62 else None for own, about in zip(exact.tolist(), rough)]


def whiten(embeddings: DataFrame, id_column: str = "vec_id", vector: str = "embedding", steps: int = STEPS,
           components: int = COMPONENTS, by_count: bool = False) -> DataFrame:
    """Whitened components of every vector.

    A vector's entries become x = floor(steps * entry).  The distinct x are
    fitted with weight one, or by their number of rows (``by_count``).  Returns
    vec_id, component (from 1, by falling variance), n (the weight of the fit),
    deviation (the sum of (n*x - S)**2 over the dimensions, S being their sums;
    null if no long holds it), whitened, explained (share of the variance) and
    identity_error (how far the covariance of the whitened vectors is from the
    identity, at most).  One row per row and component.  Left out are vectors
    that are null or empty, hold null or non-finite entries, or have another
    length than most.  Components without variance are null.
    """
    spark, work = embeddings.sparkSession, WorkTables(embeddings.sparkSession)
    usable = embeddings.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector).alias("own")).where(is_finite(F.col("own")))
    lengths = usable.groupBy(F.size("own").alias("length")).count().where("length > 0")
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if usual is None:
        return spark.createDataFrame([], RESULT)
    grid = F.transform("own", lambda entry: F.floor(entry.cast("double") * steps))
    rows = usable.where(F.size("own") == usual["length"]).select("vec_id", grid.alias("x"))
    distinct = work.save(rows.groupBy("x").agg(F.count("*").alias("size"))
                         .withColumn("w", F.col("size") if by_count else F.lit(1).cast("long")), "distinct-vectors")

    n, sums, spread = covariance(distinct, "long")
    values, vectors = np.linalg.eigh(spread)
    order = np.argsort(-values, kind="stable")[:components]
    values, vectors, total = values[order], vectors[:, order], float(np.trace(spread))
    vectors = vectors * np.where(vectors[np.abs(vectors).argmax(0), np.arange(len(order))] < 0, -1, 1)
    varies = values > NOTHING * total
    scaled = np.where(varies, vectors / np.sqrt(np.where(varies, values, 1)), np.nan)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(0))
            white = [[None if value != value else value for value in row] for row in ((x - sums / n) @ scaled).tolist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(deviations(x, n, sums), pa.int64()), pa.array(white, pa.list_(pa.float64()))],
                names=["x", "size", "w", "deviation", "white"])

    whitened = work.save(distinct.mapInArrow(
        project, "x array<long>, size long, w long, deviation long, white array<double>"), "whitened-vectors")
    error = None
    if varies.any():
        _, _, left = covariance(whitened.select(F.filter("white", F.isnotnull).alias("x"), "w"))
        error = float(np.abs(left - np.eye(len(left))).max())
    explained = F.array(*[F.lit(float(value / total) if total else None).cast("double") for value in values])
    joined = join_groups(rows, whitened.drop("w"), "x").select("vec_id", "deviation", F.posexplode("white").alias("at", "whitened"))
    return joined.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                         F.get(explained, F.col("at")).alias("explained"), F.lit(error).cast("double").alias("identity_error"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened components of all embeddings of the folder."""
    return whiten(read(spark, folder, "embeddings"))
