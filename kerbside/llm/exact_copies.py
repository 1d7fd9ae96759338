"""Exact deduplication by composable polynomial fingerprints.

A text is cut into chunks, each a row of its own.  A chunk's fingerprint is its
bytes read as one number modulo two primes.  Fingerprints of neighbouring
chunks combine by shifting the first by the length of the second, so a huge
document is hashed in parts and never as a whole.  Documents with equal
fingerprints are compared chunk by chunk before they count as copies.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import WorkTables
from .tables import broadcast_if_small, per_text, read

#: Primes below 2**30: products stay within a long.
PRIMES = (1073741789, 1073741783)
CHUNK = 1 << 20


def normal(text: str | None) -> bytes:
    """UTF-8 of the text with A-Z in lower case, other letters unchanged."""
    return (text or "").encode("utf-8", "surrogatepass").lower()


@F.pandas_udf(T.StringType())
def text_digest(texts: pd.Series) -> pd.Series:
    return pd.Series([hashlib.sha256(normal(text)).hexdigest() for text in texts], dtype=object)


@F.pandas_udf(T.BooleanType())
def same_text(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([normal(a) == normal(b) for a, b in zip(left, right)], dtype=bool)


def chunks(text: Column, size: int) -> Column:
    """The text as an array of pieces of ``size`` characters, one piece at least."""
    text = F.coalesce(text, F.lit(""))
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.length(text) / size).cast("int") - 1))
    return F.when(F.length(text) <= size, F.array(text)).otherwise(
        F.transform(starts, lambda i: F.substring(text, i * size + 1, F.lit(size))))


def chunk_prints(primes: tuple[int, int]):
    """A function of chunks: length in bytes, fingerprint and shift modulo each prime."""
    first, second = primes

    @per_text(**dict.fromkeys(("n", "a", "b", "shift_a", "shift_b"), T.LongType()))
    def prints(piece: str) -> tuple:
        raw = normal(piece)
        number = int.from_bytes(raw, "big")
        return (len(raw), number % first, number % second, pow(256, len(raw), first), pow(256, len(raw), second))

    return prints


def combined(parts: Column, value: str, shift: str, prime: int) -> Column:
    """Fingerprint of the whole from its parts in order."""
    return F.aggregate(parts, F.lit(0).cast("long"),
                       lambda total, part: (total * part[shift] + part[value]) % prime)


def fingerprints(docs: DataFrame, size: int = CHUNK, primes: tuple[int, int] = PRIMES) -> DataFrame:
    """doc_id, text_sha256, bytes and the two-part fingerprint of every text."""
    pieces = docs.select("doc_id", text_digest("text").alias("text_sha256"),
                         F.posexplode(chunks(F.col("text"), size)).alias("at", "piece"))
    part = pieces.select("doc_id", "text_sha256", "at", chunk_prints(primes)("piece").alias("p"))
    return (part.groupBy("doc_id", "text_sha256")
            .agg(F.sort_array(F.collect_set(F.struct("at", "p.*"))).alias("parts"))
            .select("doc_id", "text_sha256", F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["n"]).alias("n"),
                    combined(F.col("parts"), "a", "shift_a", primes[0]).alias("a"),
                    combined(F.col("parts"), "b", "shift_b", primes[1]).alias("b")))


def find_copies(docs: DataFrame, size: int = CHUNK, primes: tuple[int, int] = PRIMES) -> DataFrame:
    """The group of equal texts that each document belongs to.

    Texts are equal when they agree after A-Z are put in lower case; null
    counts as empty.  Of each group the largest doc_id stays.  Returns doc_id,
    keep_id, group_size, kept and text_sha256, one row per document; a row
    repeated in full counts once.  ``size`` is the chunk length in characters.
    """
    work = WorkTables(docs.sparkSession)
    key = ["n", "a", "b"]
    prints = work.save(fingerprints(docs, size, primes), "fingerprints")
    groups = prints.groupBy(*key).agg(F.max("doc_id").alias("leader"), F.count("*").alias("members")).where("members > 1")
    members = work.save(prints.join(groups, key).select("doc_id", "leader"), "members")

    pieces = (docs.select("doc_id", "text").join(broadcast_if_small(members), "doc_id")
              .select("doc_id", "leader", F.posexplode(chunks(F.col("text"), size)).alias("at", "piece")))
    leaders = pieces.where("doc_id = leader").select("leader", "at", F.col("piece").alias("leader_piece"))
    unequal = work.save(
        pieces.where("doc_id != leader").join(leaders, ["leader", "at"], "left")
        .where(~F.coalesce(same_text("piece", "leader_piece"), F.lit(False)))
        .select("doc_id").distinct().withColumn("differs", F.lit(True)), "unequal")

    # Texts that only share a fingerprint with their leader are told apart by digest.
    told = (prints.join(broadcast_if_small(unequal), "doc_id", "left")
            .withColumn("apart", F.when(F.col("differs"), F.col("text_sha256")).otherwise("")))
    key.append("apart")
    kept = told.groupBy(*key).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    work.drop("members")
    return told.join(kept, key).select("doc_id", "keep_id", "group_size",
                                       (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def find_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts among all documents of the folder."""
    return find_copies(read(spark, folder, "documents"))
