"""Chat formatting: recover who speaks in a transcript, then render canonical turns.

Speaker markers ("Human:", a role field) can be missing, unknown or wrong.  A
hidden Markov model takes the marker and simple features of each line as
observations and the true role as its state; Viterbi's algorithm gives the most
likely roles of the whole conversation.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import WorkTables
from .tables import broadcast_if_small, read

ROLES = ("system", "user", "assistant")

#: Lower-case speaker markers of each role.
MARKERS = {
    "system": ("system", "instructions"),
    "user": ("user", "human", "customer", "question", "q"),
    "assistant": ("assistant", "bot", "ai", "model", "answer", "a"),
}
LEADING = r"^\s*([A-Za-z]{1,12})\s*:\s*"

#: Probability that a marker names the true role.
MARKER_RIGHT = 0.98

#: Lines that are decoded in one go: some whole conversations or a part of a longer one.
BLOCK = 2000

#: What tells the turns apart.
PLACE = ("conv_id", "place", "digest")

#: Length classes of a line, by powers of four of its characters.
LENGTHS = 8


def role_of(marker: Column) -> Column:
    """Index of the role that a marker names, or null."""
    marker = F.lower(F.trim(marker))
    return F.coalesce(*[F.when(marker.isin(list(names)), F.lit(ROLES.index(role))) for role, names in MARKERS.items()])


def role_name(index: Column) -> Column:
    return F.coalesce(*[F.when(index == at, F.lit(role)) for at, role in enumerate(ROLES)])


def leading_role(text: Column) -> Column:
    return role_of(F.regexp_extract(text, LEADING, 1))


def keyed(turns: DataFrame) -> DataFrame:
    """Turns with their number as ``place`` and a digest of their text."""
    return turns.withColumns({"place": F.col("turn").cast("long"), "digest": F.xxhash64(F.coalesce("text", F.lit("")))})


def observed(turns: DataFrame, work: WorkTables) -> DataFrame:
    """Distinct turns with their observations, numbered through in order of conversation and turn.

    Turns without a number come last in their conversation; they and turns with
    equal numbers keep the order of the rows.
    """
    text = F.coalesce("text", F.lit(""))
    length = F.least(F.lit(LENGTHS - 1), F.floor(F.log(4.0, F.length(text) + 1.0)).cast("int"))
    lines = keyed(turns).select("conv_id", "place", "digest", length.alias("length"),
                                text.rlike(r"\?\s*$").cast("int").alias("asks"),
                                F.coalesce(role_of(F.col("role")), leading_role(text)).alias("marker"),
                                F.monotonically_increasing_id().alias("row"))
    lines = work.save(lines.groupBy("conv_id", "place", "digest", "length", "asks", "marker").agg(F.min("row").alias("row")),
                      "chat-rows")
    order = [F.col("conv_id").asc(), F.col("place").asc_nulls_last(), F.col("row").asc()]
    at = F.monotonically_increasing_id()
    lines = work.save(lines.repartitionByRange(*order).sortWithinPartitions(*order).drop("row")
                      .withColumns({"part": F.shiftright(at, 33), "at": at.bitwiseAND(F.lit((1 << 33) - 1))}), "chat-lines")
    work.drop("chat-rows")
    sizes = sorted(lines.groupBy("part").count().collect())
    before = np.cumsum([0, *(size for _, size in sizes)]).tolist()
    offsets = turns.sparkSession.createDataFrame([(part, start) for (part, _), start in zip(sizes, before)],
                                                 "part long, before long")
    return (lines.join(F.broadcast(offsets), "part").withColumn("number", F.col("at") + F.col("before"))
            .drop("part", "at", "before"))


def log_shares(counts: pd.DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Logarithms of each row's smoothed shares, from rows of (row, column, count)."""
    table = np.full(shape, 0.5)
    for row, column, count in counts.itertuples(index=False):
        table[int(row), int(column)] += count
    return np.log(table / table.sum(1, keepdims=True))


def learn(lines: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log probabilities of role changes, lengths and questions, counted over turns with a marker.

    The row after the last role is that of a conversation's start.
    """
    marked = lines.where("marker is not null")
    before = lines.select("conv_id", (F.col("number") + 1).alias("number"), F.coalesce("marker", F.lit(-1)).alias("from"))
    moves = (marked.where("conv_id is not null").join(before, ["conv_id", "number"], "left")
             .withColumn("from", F.coalesce("from", F.lit(len(ROLES))))
             .where("from >= 0").groupBy("from", "marker").count().toPandas())
    features = marked.groupBy("marker", "length", "asks").count().toPandas()
    return (log_shares(moves, (len(ROLES) + 1, len(ROLES))),
            log_shares(features[["marker", "length", "count"]], (len(ROLES), LENGTHS)),
            log_shares(features[["marker", "asks", "count"]], (len(ROLES), 2)))


def best_roles(emit: np.ndarray, moves: np.ndarray, start: np.ndarray, last: int = -1) -> np.ndarray:
    """The most likely states of one chain, which ends in the state ``last`` unless that is negative."""
    came, score = np.zeros(emit.shape, np.int64), start + emit[0]
    for t in range(1, len(emit)):
        ways = score[:, None] + moves
        came[t], score = ways.argmax(0), ways.max(0) + emit[t]
    path = [int(score.argmax()) if last < 0 else last]
    for t in range(len(emit) - 1, 0, -1):
        path.append(int(came[t, path[-1]]))
    return np.array(path[::-1])


def best_scores(emit: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Best score of a chain for each row of ``moves`` that leads into it and each last state."""
    score = moves + emit[0]
    for line in emit[1:]:
        score = (score[:, :, None] + moves[:-1]).max(1) + line
    return score


def states_at_cuts(tables: pd.DataFrame) -> pd.DataFrame:
    """For every part of one conversation, the states of the best path before it and at its end.

    The parts come as their ``best_scores``; -1 stands for no part before and
    for a free end.
    """
    tables = tables.sort_values("part", ignore_index=True)
    scores = np.array(tables["scores"].tolist()).reshape(-1, len(ROLES) + 1, len(ROLES))
    score, came = scores[0, -1], []
    for table in scores[1:]:
        ways = score[:, None] + table[:-1]
        came.append(ways.argmax(0))
        score = ways.max(0)
    ends = [int(score.argmax())]
    for back in came[::-1]:
        ends.append(int(back[ends[-1]]))
    ends = ends[::-1]
    return tables[["conv_id", "part"]].assign(before=[-1, *ends[:-1]], after=ends)


def blocks_of(lines: DataFrame, work: WorkTables) -> DataFrame:
    """Lines with the block that they are decoded in, as columns bin and part.

    Whole conversations share a bin by their hash.  One of more than BLOCK lines
    is a bin of its own, cut into parts; lines without a conversation are dealt
    by number.
    """
    long = work.save(lines.where("conv_id is not null").groupBy("conv_id").agg(F.min("number").alias("start"), F.count("*").alias("n"))
                     .where(F.col("n") > BLOCK).select("conv_id", "start"), "long-conversations")
    bins = F.lit(lines.count() // BLOCK + 1)
    dealt = F.when(F.col("conv_id").isNull(), F.floor(F.col("number") / BLOCK)).otherwise(F.pmod(F.xxhash64("conv_id"), bins))
    return work.save(lines.join(broadcast_if_small(long), "conv_id", "left").select(
        *lines.columns, F.when(F.col("start").isNull(), dealt).otherwise(F.col("conv_id")).alias("bin"),
        F.coalesce(F.floor((F.col("number") - F.col("start")) / BLOCK), F.lit(-1)).alias("part")), "chat-blocks")


def recover_roles(lines: DataFrame, work: WorkTables) -> DataFrame:
    """conv_id, place, digest and the index of the recovered role.

    The parts of a long conversation are first reduced to their best scores.
    Combined in order, these give the states at the cuts, and with them every
    part yields its piece of the best path of the whole.  Lines without a
    conversation stand alone.
    """
    moves, lengths, asks = learn(lines)
    wrong = math.log((1 - MARKER_RIGHT) / (len(ROLES) - 1))
    markers = np.where(np.eye(len(ROLES), dtype=bool), math.log(MARKER_RIGHT), wrong)

    def emissions(rows: pd.DataFrame) -> np.ndarray:
        emit = lengths[:, rows["length"]].T + asks[:, rows["asks"]].T
        known = rows["marker"].notna().to_numpy()
        emit[known] += markers[:, rows["marker"][known].astype(int)].T
        return emit

    def reduce(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("number", ignore_index=True)
        return rows[["conv_id", "part"]][:1].assign(scores=[best_scores(emissions(rows), moves).ravel().tolist()])

    def decode(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("number", ignore_index=True)
        emit, alone = emissions(rows), rows["alone"]
        first = rows["conversation"].diff().ne(0) | alone | alone.shift(fill_value=False)
        bounds = [*np.flatnonzero(first), len(rows)]
        before, after = int(rows["before"][0]), int(rows["after"][0])
        rows["role"] = np.concatenate([
            best_roles(emit[a:b], moves[:-1], np.zeros(len(ROLES)) if alone[a] else moves[before], after)
            for a, b in zip(bounds, bounds[1:])])
        return rows[["number", "role"]]

    lines = blocks_of(lines, work)
    tables = (lines.where("part >= 0").groupBy("conv_id", "part")
              .applyInPandas(reduce, "conv_id long, part long, scores array<double>"))
    cuts = work.save(tables.groupBy("conv_id").applyInPandas(states_at_cuts, "conv_id long, part long, before int, after int"), "chat-cuts")
    # Without nulls, pandas keeps large ids exact.
    whole = lines.join(broadcast_if_small(cuts), ["conv_id", "part"], "left").select(
        "number", "bin", "part", "length", "asks", "marker", F.col("conv_id").isNull().alias("alone"),
        F.coalesce("conv_id", F.lit(0)).alias("conversation"),
        *[F.coalesce(name, F.lit(-1)).alias(name) for name in ("before", "after")])
    return (whole.groupBy("bin", "part").applyInPandas(decode, "number long, role int")
            .join(lines.select("number", "conv_id", "place", "digest"), "number").drop("number"))


def format_turns(turns: DataFrame) -> DataFrame:
    """Render every turn of (conv_id, turn, role, text) with its recovered role.

    Returns conv_id, turn, role, marker_role (what the marker says, or null) and
    rendered, one row per input row.  Null texts render as empty turns; turns
    repeated in full count once when roles are recovered.
    """
    work = WorkTables(turns.sparkSession)
    turns = turns.select("conv_id", "turn", "role", "text")
    roles = recover_roles(observed(turns, work), work)
    roles = (roles.groupBy("conv_id", "place", "digest").agg(F.min("role").alias("state"))
             .withColumnsRenamed({name: f"of_{name}" for name in PLACE}))
    same = [F.col(name).eqNullSafe(F.col(f"of_{name}")) for name in PLACE]
    text = F.coalesce("text", F.lit(""))
    role = role_name(F.col("state"))
    said = F.when(leading_role(text).isNotNull(), F.regexp_replace(text, LEADING, "")).otherwise(text)
    return (keyed(turns).join(roles, same)
            .select("conv_id", "turn", role.alias("role"),
                    role_name(F.coalesce(role_of(F.col("role")), leading_role(text))).alias("marker_role"),
                    F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), said, F.lit("<|im_end|>")).alias("rendered")))


def hidden_turn_accuracy(turns: DataFrame, groups: int = 3) -> DataFrame:
    """How many speakers are recovered when their markers are missing, by role.

    The turns are dealt to ``groups`` by conversation and number.  Each group in
    turn has its roles hidden, and they are recovered from the texts, the order
    and the other roles.  Returns role, turns, recovered and share; rows without
    a role are context only, and a role that no one recovers, such as one
    written in capitals, has a share of 0.
    """
    work = WorkTables(turns.sparkSession)
    group = F.pmod(F.xxhash64("conv_id", "turn"), F.lit(groups))
    turns = turns.select("conv_id", "turn", "role", "text", group.alias("of"))
    judged = None
    for hidden in range(groups):
        shown = turns.withColumn("role", F.when(F.col("of") != hidden, F.col("role")))
        roles = (recover_roles(observed(shown, work), work).groupBy("conv_id", "place", "digest")
                 .agg(role_name(F.min("role")).alias("found")).withColumnsRenamed({name: f"of_{name}" for name in PLACE}))
        same = [F.col(name).eqNullSafe(F.col(f"of_{name}")) for name in PLACE]
        own = work.save(keyed(turns.where((F.col("of") == hidden) & F.col("role").isNotNull())).join(roles, same)
                        .groupBy("role").agg(F.count("*").alias("turns"), F.count_if(F.col("found") == F.col("role")).alias("recovered")),
                        f"judged-{hidden}")
        judged = own if judged is None else judged.unionByName(own)
    return (judged.groupBy("role").agg(F.sum("turns").alias("turns"), F.sum("recovered").alias("recovered"))
            .withColumn("share", F.col("recovered") / F.col("turns")))


def format_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Render every turn of the folder's conversations."""
    return format_turns(read(spark, folder, "conversations"))


def conversation_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Recovered speakers among the folder's conversations, by role."""
    return hidden_turn_accuracy(read(spark, folder, "conversations"))
