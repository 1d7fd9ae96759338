"""Near duplicates: a Jaccard join of word-shingle sets by chosen paths.

Two texts are linked when their sets of five-word shingles have a Jaccard
similarity of 0.8 or more.  To find candidates, sets are split again and again
by a sampled shared shingle: each takes the path of its least shingles under a
series of random orders, and similar sets tend to take the same path.  The runs
are repeated with other orders until the wanted recall is reached.  Sets that
met on any path form clusters.  Texts that only share a template may meet by
chance where there are many, so a large cluster of mostly unlike texts is split
again by longer paths, in more runs.  Within the clusters all pairs are compared
exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import WorkTables
from .components import connected_components
from .shingles import digests, min_hashes, plain_words, roots, shingles, similar_sets
from .tables import broadcast_if_small, read

WORDS, SIMILARITY, RECALL = 5, 0.8, 0.9999

#: Shingles on a path, and on the longer paths that split large clusters of unlike texts.
SHORT, LONG = 6, 12

#: Share of alike pairs from which on a large cluster is compared as it is.
ALIKE = 0.25

#: Texts that are compared with each other in one go; larger clusters are compared block by block.
BLOCK = 2000

#: Bytes of text that a task turns into shingles at once, and the least that a text counts.
SLICE, LEAST = 250_000, 250


def runs_for(recall: float, similarity: float, steps: int) -> int:
    """Runs until a pair of just this similarity has shared a path with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** steps))


def text_slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Ids and plain texts of a batch, about SLICE bytes at a time."""
    start, size, texts = 0, 0, []
    for at, text in enumerate(batch.column("text")):
        texts.append(plain_words(text.as_py()))
        size += max(len(texts[-1]), LEAST)
        if size >= SLICE or at + 1 == batch.num_rows:
            yield batch.slice(start, len(texts)), texts
            start, size, texts = at + 1, 0, []


def text_paths(docs: DataFrame, runs: int, steps: int, words: int, seed: int) -> DataFrame:
    """doc_id, a digest of the words, and the path of every run; no paths without words.

    Every step of every run has an order of its own, so that runs are independent.
    """
    rng = np.random.default_rng(seed)
    factors = rng.integers(0, 1 << 63, steps, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                hashes, counts = shingles(texts, words)
                least = min_hashes(hashes, counts, runs * steps, seed).reshape(-1, runs, steps)
                path = np.zeros(least.shape[:2], np.uint64) + np.arange(runs, dtype=np.uint64) * factors[0]
                for at, factor in enumerate(factors):
                    step = least[:, :, at] * factor
                    path += (step ^ (step >> np.uint64(32))) * factor
                path ^= path >> np.uint64(30)
                offsets = np.concatenate([[0], np.cumsum(counts > 0)]).astype(np.int32) * runs
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(digests(texts), pa.binary()),
                     pa.ListArray.from_arrays(offsets, path.view(np.int64).reshape(-1))],
                    names=["doc_id", "digest", "paths"])
        pa.default_memory_pool().release_unused()

    return docs.select("doc_id", "text").mapInArrow(paths, "doc_id long, digest binary, paths array<long>")


def clusters_on_paths(texts: DataFrame, work: WorkTables, name: str) -> DataFrame:
    """doc_id and cluster of all texts (doc_id, paths) that share a path with another one."""
    on = texts.select("doc_id", F.explode("paths").alias("path"))
    first = on.groupBy("path").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    edges = on.join(first, "path").where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    met = connected_components(edges, work, name)
    return (met.unionByName(met.select(F.col("root").alias("node"), "root").distinct())
            .select(F.col("node").alias("doc_id"), F.col("root").alias("cluster")))


def unlike_clusters(clusters: DataFrame, texts: DataFrame, runs: int, similarity: float) -> DataFrame:
    """Clusters larger than a block in which fewer than ALIKE of the pairs are alike.

    Pairs of just this similarity share a known part of their paths, so the
    number of texts on each path tells how many pairs are alike.
    """
    large = clusters.groupBy("cluster").agg(F.count("*").alias("size")).where(F.col("size") > BLOCK)
    on = clusters.join(broadcast_if_small(large), "cluster").join(texts, "doc_id")
    return (on.select("cluster", "size", F.explode("paths").alias("path"))
            .groupBy("cluster", "size", "path").agg(F.count("*").cast("double").alias("n"))
            .groupBy("cluster", "size").agg(F.sum(F.col("n") * F.col("n")).alias("shared"))
            .where(F.col("shared") < ALIKE * similarity ** SHORT * runs * F.col("size") * F.col("size"))
            .select("cluster"))


def likely_clusters(docs: DataFrame, texts: DataFrame, words: int, similarity: float, recall: float, seed: int,
                    work: WorkTables) -> DataFrame:
    """doc_id and cluster of the texts (doc_id, paths) that may have a near duplicate."""
    clusters = clusters_on_paths(texts, work, "clusters")
    unlike = work.save(unlike_clusters(clusters, texts, runs_for(recall, similarity, SHORT), similarity), "unlike-clusters")
    if unlike.isEmpty():
        return clusters
    unlike = broadcast_if_small(unlike)
    apart = work.save(clusters.join(unlike, "cluster", "left_semi").select("doc_id"), "unlike-texts")
    longer = text_paths(docs.select("doc_id", "text").join(broadcast_if_small(apart), "doc_id"),
                        runs_for(recall, similarity, LONG), LONG, words, seed)
    parts = clusters_on_paths(work.save(longer, "longer-paths"), work, "split-clusters")
    return clusters.join(unlike, "cluster", "left_anti").select("doc_id", "cluster").unionByName(parts)


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, cluster, weight and the distinct shingles of every text, as 32-bit hashes."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                hashes, counts = shingles(texts, words)
                own = [np.unique(part) for part in np.split((hashes >> np.uint64(32)).astype(np.uint32).view(np.int32),
                                                            np.cumsum(counts)[:-1])]
                offsets = np.concatenate([[0], np.cumsum([len(part) for part in own])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("cluster"), rows.column("weight"),
                     pa.ListArray.from_arrays(offsets, np.concatenate(own))],
                    names=["doc_id", "cluster", "weight", "shingles"])
        pa.default_memory_pool().release_unused()

    return docs.select("doc_id", "cluster", "weight", "text").mapInArrow(
        sets, "doc_id long, cluster long, weight long, shingles array<int>")


def exact_links(sets: DataFrame, similarity: float) -> DataFrame:
    """doc_id, its component's first text within the block, and the documents linked there.

    Small clusters share a task.  A cluster of more than BLOCK texts is cut into
    blocks, and every pair of blocks is compared once.
    """
    sizes = sets.groupBy("cluster").agg(F.count("*").alias("size"))
    packs = max(1, sets.count() * 2 // BLOCK)
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    placed = (sets.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
              .withColumn("pack", F.when(blocks > 1, F.col("cluster")).otherwise(
                  -1 - F.pmod(F.xxhash64("cluster"), F.lit(packs))))
              .withColumn("other", other)
              .select("pack", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                      "doc_id", "block", "weight", "shingles"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("doc_id")
        alike = similar_sets(rows["shingles"].tolist(), similarity)
        if rows["low"].iloc[0] != rows["high"].iloc[0]:
            side = rows["block"].to_numpy()
            alike &= side[:, None] != side
        links = alike @ rows["weight"].to_numpy()
        ids = rows["doc_id"].to_numpy()
        return pd.DataFrame({"doc_id": ids, "first": ids[roots(alike)], "links": links})[links > 0]

    return placed.groupBy("pack", "low", "high").applyInPandas(compare, "doc_id long, first long, links long")


def join_similar(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY, recall: float = RECALL,
                 seed: int = 5) -> DataFrame:
    """The class of near duplicates of every document, and the number of its links.

    Words are compared in lower case and without ASCII punctuation.  Texts with
    the same words are copies; they are joined as one text and count as linked.
    Returns doc_id, class_id (the smallest doc_id that a chain of links leads
    to), links (other documents of at least this similarity) and copies (those
    among them with the same words), one row per document; a repeated row
    counts once.  Null texts and texts without words are alone in their class.
    """
    work = WorkTables(docs.sparkSession)
    paths = work.save(text_paths(docs, runs_for(recall, similarity, SHORT), SHORT, words, seed), "text-paths")
    paths = paths.withColumn("digest", F.when(F.size("paths") > 0, F.col("digest")).otherwise(
        F.col("doc_id").cast("string").cast("binary")))
    own = paths.select("doc_id", "digest").distinct()
    copies = work.save(own.groupBy("digest").agg(F.min("doc_id").alias("text_id"), F.count("*").alias("weight")), "texts")
    texts = paths.join(copies.select(F.col("text_id").alias("doc_id"), "digest"), ["doc_id", "digest"])
    clusters = likely_clusters(docs, texts.select("doc_id", "paths"), words, similarity, recall, seed + 1, work)
    clusters = work.save(clusters.join(copies.select(F.col("text_id").alias("doc_id"), "weight"), "doc_id"), "cluster-texts")
    members = docs.select("doc_id", "text").join(broadcast_if_small(clusters), "doc_id")
    sets = work.save(shingle_sets(members, words), "shingle-sets")
    links = work.save(exact_links(sets, similarity), "links")
    work.drop("shingle-sets", "clusters", "cluster-texts", "unlike-clusters", "unlike-texts",
              "longer-paths", "split-clusters")
    classes = connected_components(links.select(F.col("doc_id").alias("a"), F.col("first").alias("b")), work, "classes")
    found = (links.groupBy("doc_id").agg(F.sum("links").alias("links"))
             .join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .withColumnRenamed("doc_id", "text_id"))
    near = copies.join(found, "text_id", "left").select(
        "digest", F.coalesce("root", "text_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"), (F.col("weight") - 1).alias("copies"))
    return own.join(near, "digest").select("doc_id", "class_id", "links", "copies")


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents of the folder."""
    return join_similar(read(spark, folder, "documents"))
