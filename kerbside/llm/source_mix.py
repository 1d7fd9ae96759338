"""Mix sources to target weights by repeating or thinning their documents.

Sizes are summed per source, each source gets a target number of words, and
target over size is the source's rate.  Every document is taken floor(rate)
times, and once more with a probability equal to the fraction, drawn by a
seeded hash of its id, so reruns take the same documents.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ..session import WorkTables
from .tables import broadcast_if_small, read

#: Hash values are cut at one of so many places per source.
BINS = 4096
SEED = 20


@F.pandas_udf(T.LongType())
def word_count(texts: pd.Series) -> pd.Series:
    """Words between ASCII white space; a null text has none."""
    return pd.Series([len(text.encode("utf-8", "surrogatepass").split()) if text else 0 for text in texts],
                     dtype="int64")


def weigh_in_turn(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, ordered by code point and null last, the weights in turn."""
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn % len(weights) + 1))


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight).

    The targets add up to ``share`` times all sizes and are proportional to the
    weights, except that none exceeds ``most`` times its source's size; what a
    source can't use goes to the others by weight.  All sources below their cap
    then have the same target per weight, the level.  Going through the sources
    by the level that would fill them, it is the first one that doesn't.
    """
    full = F.lit(most) * F.col("source_size")
    by_fill = Window.orderBy("fill", F.asc_nulls_last("source"))
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    left = F.lit(share) * F.sum("source_size").over(everywhere) - F.coalesce(F.sum(full).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (sources.withColumn("fill", full / F.col("weight"))
            .withColumn("level", left / weight_left)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("fill"), F.col("level"))).over(everywhere))
            .withColumn("target", F.least(full, F.coalesce(F.col("level"), F.lit(float("inf"))) * F.col("weight")))
            .drop("fill", "level", "weight"))


def place(seed: int) -> Column:
    """The place of a document's hash among BINS."""
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BINS)).cast("int")


def source_cuts(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Per source of (source, bin, size) rows: source_size, target, whole copies and the cut of the extra one.

    Documents placed up to the cut are taken once more.  The cut is put where
    they hold the wanted fraction of the source's words, so that a few very long
    documents don't carry the source away from its target.
    """
    bins = sizes.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    sources = source_targets(
        weigh_in_turn(bins.groupBy("source").agg(F.sum("bin_size").alias("source_size")), weights), share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = sources.withColumn("whole", F.floor(rate)).withColumn("fraction", rate - F.floor(rate))
    up_to = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.sum("bin_size").over(up_to) - F.col("bin_size") / 2
    return (bins.withColumn("middle", middle).withColumnRenamed("source", "of")
            .join(sources, F.col("of").eqNullSafe(F.col("source")))
            .groupBy("of", "source_size", "target", "whole")
            .agg(F.max(F.when(F.col("middle") < F.col("fraction") * F.col("source_size"), F.col("bin"))).alias("cut")))


def copies() -> Column:
    return (F.col("whole") + F.when(F.col("bin") <= F.col("cut"), 1).otherwise(0)).cast("int")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                seed: int = SEED) -> DataFrame:
    """How often each document is taken, and how many words that gives.

    Returns doc_id, size, source_size, target, taken, source and copies, one row
    per input row; sizes are words.  Null and empty texts have size 0;
    null is a source like any other; a source without words has target 0.
    """
    work = WorkTables(docs.sparkSession)
    sizes = work.save(docs.select("doc_id", "source", word_count("text").alias("size"), place(seed).alias("bin")), "sizes")
    return (sizes.join(source_cuts(sizes, weights, share, most), F.col("source").eqNullSafe(F.col("of")))
            .withColumn("copies", copies())
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                    "source", "copies"))


def take_mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
             seed: int = SEED) -> DataFrame:
    """The mixed documents: every row as often as ``mix_sources`` says.

    Texts meet the per-source table only, so they are not shuffled by document.
    """
    work = WorkTables(docs.sparkSession)
    sizes = docs.select("source", place(seed).alias("bin"), word_count("text").alias("size"))
    cuts = work.save(source_cuts(work.save(sizes, "sizes"), weights, share, most), "cuts")
    work.drop("sizes")
    placed = docs.select(F.struct("*").alias("row"), F.col("source").alias("row_source"), place(seed).alias("bin"))
    return (placed.join(broadcast_if_small(cuts), F.col("row_source").eqNullSafe(F.col("of")))
            .withColumn("copy", F.explode(F.array_repeat(F.lit(1), copies()))).select("row.*"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents of the folder to half as many words again, weights 3, 1, 2 in turn."""
    return mix_sources(read(spark, folder, "documents"))
