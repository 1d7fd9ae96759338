"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import WorkTables


def connected_components(edges: DataFrame, work: WorkTables, name: str = "components") -> DataFrame:
    """Rows (node, root) for every node of the edges (a, b); the root is the component's smallest node.

    Alternates two contractions until nothing changes: every node links its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    Paths halve in each round, so the rounds grow with the logarithm of the
    component's width.  Roots themselves have no row.
    """
    ordered = (F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    links = work.save(edges.where("a != b").select(*ordered).distinct(), name)
    before = None
    while (state := tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())) != before:
        before = state
        links = work.save(link_smaller(link_larger(links)), name)
    return links


def link_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("least", "node"))
    return (links.select(F.col("root").alias("at"), "node").join(least.withColumnRenamed("node", "at"), "at")
            .select("node", F.col("least").alias("root")).distinct())


def link_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    others = (links.join(least, "node").where("root != least")
              .select(F.col("root").alias("node"), F.col("least").alias("root")))
    return least.select("node", F.col("least").alias("root")).unionByName(others).distinct()
