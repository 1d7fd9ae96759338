"""Spelling variants: words that differ by one code point, found on a relational trie.

The trie of all words is a table of edges.  Every word walks down it as a state
(word, position, node, edits), and each level of the trie is one join of the
states with the edges of that level.  A state that ends at a word after exactly
one edit has found a neighbour.

Two such words agree on the first half of their letters or on the last half.
So the trie holds every word forwards and backwards, and a walk starts at the
node of the word's first half, where few branches are left.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import WorkTables
from .tables import read

#: Words have this many code points and occurrences at least.
LETTERS, TIMES = 7, 2

#: One in so many words of a document loses a code point.
SLIPS = 31

#: A near word is a form when it occurs this many times as often.
OFTENER = 10

#: A chain of forms has at most 19 steps, as counts grow tenfold: five doublings.
DOUBLINGS = 5

#: Letters up to which a trie level is one letter; later levels double their length.
SINGLE = 32

#: Hashes by which a node marks the endings of the words below it.
SEEDS = (0, 1)

#: Distinct words that a task counts before it passes them on.
COUNTED = 200_000


def words_of(text: str | None, letters: int) -> Counter:
    """Runs of Latin letters with ``letters`` or more code points, A-Z in lower case, and their numbers."""
    lower = (text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    return Counter(re.findall(f"[a-zÀ-ÿ]{{{letters},}}", lower))


def slipped(doc_id: int | None, word: str) -> str:
    """The word as it counts for this document: by its checksum, one in SLIPS lacks a code point."""
    check = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
    at = check % len(word)
    return word if check % SLIPS else word[:at] + word[at + 1:]


def count_words(docs: DataFrame, letters: int = LETTERS, times: int = TIMES) -> DataFrame:
    """word and n, its occurrences in all texts; null texts have no words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array(list(seen), pa.string()), "n": pa.array(list(seen.values()), pa.int64())})

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for word, n in words_of(text.as_py(), letters).items():
                    if len(word := slipped(doc_id, word)) >= letters:
                        seen[word] += n
                if len(seen) > COUNTED:
                    yield rows()
                    seen.clear()
        yield rows()

    return (docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= times))


def cuts(longest: int) -> list[int]:
    """Positions between the trie's levels: one letter apart at first, then doubling."""
    ends = list(range(min(longest, SINGLE) + 1))
    while ends[-1] < longest:
        ends.append(ends[-1] * 2)
    return ends


def tail_bit(tail: Column, seed: int) -> Column:
    """A long with one bit set, chosen by one of the hashes of a word's rest."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(F.lit(seed), tail), F.lit(64)).cast("int"))


def rest(text: str, start: Column | int) -> Column:
    return F.substr(F.col(text), F.lit(start) + 1 if isinstance(start, int) else start + 1)


def node_at(end: int) -> Column:
    """The trie node that a word reaches after its first ``end`` letters."""
    return F.xxhash64("side", F.substring("text", 1, end))


def trie_edges(words: DataFrame, ends: list[int], level: int) -> DataFrame:
    """Edges between two cuts: node, label, and either child with the tails below it, or the word that ends there."""
    start, end = ends[level], ends[level + 1]
    # Walks to a word start at half the length of the shorter neighbour.
    met = words.where((F.col("letters") > start) & (F.floor((F.col("letters") - 1) / 2) < end))
    label = F.substring("text", start + 1, end - start)
    inner = (met.where(F.col("letters") > end)
             .groupBy(node_at(start).alias("node"), label.alias("label"), node_at(end).alias("child"))
             .agg(*[F.bit_or(tail_bit(rest("text", end), seed)).alias(f"tails_{seed}") for seed in SEEDS])
             .withColumn("found", F.lit(None).cast("string")))
    none = F.lit(None).cast("long")
    ending = met.where(F.col("letters") <= end).select(
        node_at(start).alias("node"), label.alias("label"), none.alias("child"),
        *[none.alias(f"tails_{seed}") for seed in SEEDS], F.col("text").alias("found"))
    return inner.unionByName(ending)


def walk(states: DataFrame, edges: DataFrame, width: int) -> DataFrame:
    """Take every state (text, side, at, node, edits) over the edges of one level.

    Of two neighbours only the shorter one, or the one that sorts first, finds
    the other: a letter is replaced by a later one, or inserted.  After its edit
    a state must match, so it goes on only to nodes whose tails can hold its own.
    """
    at, label, changed = F.col("at"), F.col("label"), F.col("edits") == 1
    ahead = states.select("*", F.substr("text", at + 1, F.lit(width)).alias("next"), rest("text", at).alias("left"),
                          *[tail_bit(rest("text", at + width), seed).alias(f"after_{seed}") for seed in SEEDS],
                          *[tail_bit(rest("text", at + (width - 1)), seed).alias(f"after_insert_{seed}") for seed in SEEDS])
    same = label == F.col("next")
    one_edit = lambda own: F.levenshtein(own, label, 1) == 1
    below = lambda bit: reduce(and_, [F.col(f"tails_{seed}").bitwiseAND(F.col(f"{bit}_{seed}")) != 0 for seed in SEEDS])
    step = lambda ok, to, edits: F.when(ok, F.struct((at + to).cast("int").alias("at"), F.lit(edits).alias("edits")))
    inserted = below("after_insert") & (F.lit(True) if width == 1 else one_edit(F.substr("text", at + 1, F.lit(width - 1))))
    replaced = below("after") & (label > F.col("next")) & (F.length("next") == width) & (F.lit(True) if width == 1 else one_edit(F.col("next")))
    onward = F.when(changed, F.array(step(same & below("after"), width, 1))).otherwise(F.array(
        step(same, width, 0), step(replaced, width, 1), step(inserted, width - 1, 1)))
    longer = F.length("label") > F.length("left")
    ends_here = F.when(changed, label == F.col("left")).otherwise(
        (longer | ((F.length("label") == F.length("left")) & (label > F.col("left")))) & one_edit(F.col("left")))
    options = F.when(F.col("found").isNull(), onward).otherwise(F.array(step(ends_here, 0, 1)))
    return (ahead.join(edges, "node").where(~changed | same | F.col("found").isNotNull())
            .select("text", "side", "child", "found", F.explode(F.filter(options, lambda o: o.isNotNull())).alias("to"))
            .select("text", "side", "to.at", F.col("child").alias("node"), "to.edits", "found"))


def near_words(words: DataFrame, work: WorkTables) -> DataFrame:
    """Pairs (word, near) of words that differ by one inserted, deleted or replaced code point, both ways round."""
    both = work.save(words.select(F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("word").alias("text")),
                                                    F.struct(F.lit(1).alias("side"), F.reverse("word").alias("text")))).alias("w"))
                     .select("w.*", F.length("w.text").alias("letters")), "trie-words")
    longest = both.agg(F.max("letters")).first()[0] or 0
    ends = cuts(longest)
    half = F.floor(F.col("letters") / 2)
    found, states = [], None
    for level, (start, end) in enumerate(zip(ends, ends[1:])):
        fresh = (both.where((half >= start) & (half < end))
                 .select("text", "side", F.lit(start).alias("at"), node_at(start).alias("node"), F.lit(0).alias("edits")))
        states = fresh if states is None else states.unionByName(fresh)
        met = work.save(walk(states, trie_edges(both, ends, level), end - start), f"level-{level}")
        found.append(met.where("found is not null").select("side", "text", "found"))
        states = met.where("found is null").drop("found")
    if not found:
        return words.select("word", F.col("word").alias("near")).limit(0)
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    forwards = lambda name: F.when(F.col("side") == 1, F.reverse(name)).otherwise(F.col(name))
    pairs = work.save(pairs.select(forwards("text").alias("word"), forwards("found").alias("near")).distinct(), "near-words")
    work.drop("trie-words", *(f"level-{level}" for level in range(len(ends) - 1)))
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))


def spelling_variants(docs: DataFrame, letters: int = LETTERS, times: int = TIMES, oftener: int = OFTENER) -> DataFrame:
    """Group the words of all texts with the more frequent spelling that they vary.

    Words are runs of Latin letters with ``letters`` or more code points that
    occur ``times`` or more in all texts.  A word's form is its most frequent
    near word (ties: the one that sorts first), if that occurs ``oftener`` times
    as often.  Returns word, form (or null), root (the end of the chain of
    forms), n, n_near and form_n, one row per word.  Null and empty texts have
    no words; a repeated row counts again.
    """
    work = WorkTables(docs.sparkSession)
    words = work.save(count_words(docs, letters, times), "words")
    pairs = near_words(words, work)
    known = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    near = (pairs.join(known, "near").groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")))
    often = -F.col("best.n") >= oftener * F.col("n")
    formed = work.save(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(often, F.col("best.near")).alias("form"),
        F.when(often, -F.col("best.n")).alias("form_n")), "forms")
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(DOUBLINGS):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = work.save(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")),
                          "roots")
    return (formed.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def group_document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents of the folder."""
    return spelling_variants(read(spark, folder, "documents"))
