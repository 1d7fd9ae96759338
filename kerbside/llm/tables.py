"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import WorkTables

#: Rows of two numbers that a broadcast may hold: about 16 MB.
BROADCAST_ROWS = 1_000_000


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def broadcast_if_small(ids: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast for a written table of ids when its row count allows it."""
    return F.broadcast(ids) if ids.count() <= most else ids


def join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join every row to the row of its group; ``groups`` is a written table with the number of rows as ``size``.

    Groups with a thousandth of all rows or more are a thousand at most.  Their
    sizes are broadcast, and each is spread over several tasks.
    """
    total = groups.agg(F.sum("size")).first()[0] or 0
    hot = (groups.where(F.col("size") * 1000 >= total)
           .select(key, F.ceil(F.col("size") * 1000 / max(total, 1)).cast("int").alias("spread")))
    spread = F.coalesce("spread", F.lit(1))
    dealt = (rows.withColumn("deal", F.xxhash64(*[name for name in rows.columns if name != key]))
             .join(F.broadcast(hot), key, "left").withColumn("deal", F.pmod("deal", spread).cast("int")).drop("spread"))
    copied = (groups.drop("size").join(F.broadcast(hot), key, "left")
              .withColumn("deal", F.explode(F.sequence(F.lit(0), spread - 1))).drop("spread"))
    return dealt.join(copied, [key, "deal"], "left").drop("deal")


def without_rows(docs: DataFrame, decided: DataFrame, dropped: Column) -> DataFrame:
    """The documents but those whose rows in ``decided`` all say ``dropped``.

    Only the dropped ids meet the texts.  Where the numbers of rows differ, rows
    with the same id and text stay once.  Rows without an id all stay.
    """
    work = WorkTables(docs.sparkSession)
    decided = work.save(decided.select("doc_id", dropped.alias("dropped")), "decided")
    gone = work.save(decided.groupBy("doc_id").agg(F.bool_and("dropped").alias("dropped")).where("dropped").select("doc_id"),
                     "dropped")
    once = docs
    if docs.count() != decided.count():
        digest = "digest of the text"
        named = docs.where("doc_id is not null").withColumn(digest, F.sha2("text", 256))
        once = (named.dropDuplicates(["doc_id", digest]).drop(digest)
                .unionByName(docs.where("doc_id is null")))
    work.drop("decided")
    return once.join(broadcast_if_small(gone), "doc_id", "left_anti").select(*docs.columns)


def per_text(**columns: T.DataType) -> Callable:
    """Turn a function of one text, which returns a tuple, into a function of a text column.

    The result is a struct with the named columns; texts travel in Arrow batches.
    """
    def wrap(function: Callable) -> Callable:
        def run(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([function(text) for text in texts], columns=list(columns))

        return F.pandas_udf(run, T.StructType([T.StructField(*column) for column in columns.items()]))

    return wrap
