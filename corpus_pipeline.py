"""Turn raw documents into training tokens, one written stage after the other.

Every stage takes (spark, docs, folder), the documents that the stage before
kept and the folder of the raw tables.  All but the last return rows with the
columns of the documents, whatever further columns these have.  Null and empty
texts are scored like any other, equal each other, have no near duplicates, and
are repeated as often as the other texts of their source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.exact_copies import find_copies
from kerbside.llm.ngram_join import join_similar
from kerbside.llm.pairwise_quality import CUT, learn_quality, quality_score, taught_labels
from kerbside.llm.pieces import default_model, encode_texts
from kerbside.llm.source_mix import take_mix
from kerbside.llm.tables import read, without_rows
from kerbside.session import WorkTables


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the pairwise quality model predicts good."""
    model = learn_quality(docs, taught_labels(spark, folder))
    return docs.where(quality_score(F.col("text"), model) >= CUT)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts, the one with the largest id."""
    return without_rows(docs, find_copies(docs), ~F.col("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates, the one with the smallest id."""
    return without_rows(docs, join_similar(docs), F.col("doc_id") != F.col("class_id"))


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or thinned so that their sources reach the target weights."""
    return take_mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document."""
    return encode_texts(docs, default_model())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources", mix_by_source),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each is written to the shared folder and read again."""
    work, docs = WorkTables(spark), read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, folder), "stage-" + name.replace(" ", "-"))
    work.close(keep=("stage-" + STAGES[-1][0].replace(" ", "-"),))
    return docs
