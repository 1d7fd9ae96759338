"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule, so that a policy (a versioned choice of rules) is
applied, changed or compared later with bit operations alone, without reading
the texts again.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import per_text, read

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
SMALL = bytes(range(97, 123))

#: Rule names and their failure conditions, in the order of their bits.
RULES = {
    "too_short": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "10 * n_dup_lines > 3 * n_lines",
    "capitals": "n_capitals > n_small",
}

BASE = ("too_short", "repeated_words")

#: Versioned policies: the rules whose failure rejects a document.
POLICIES = {"base": BASE, "v1": (*BASE, "symbols"), "v2": tuple(RULES)}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_capitals", "n_small")


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    total = end = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            total += start + 3 - max(start, end)
            end = start + 3
    return total


def measure(text: str | None) -> tuple[int, ...]:
    """The values of MEASURES for one text; a null text measures as an empty one."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    spaces = len(raw) - len(raw.translate(None, SPACES))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (len(words), len(text) - spaces, len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines),
            len(raw) - len(raw.translate(None, CAPITALS)), len(raw) - len(raw.translate(None, SMALL)))


measures = per_text(**dict.fromkeys(MEASURES, T.LongType()))(measure)


def mask(rules: tuple[str, ...]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def ledger(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Measurements and failure bits of every document, one row per input row.

    Null and empty texts have zero words and fail ``too_short``.  Repeated rows
    are measured alike; columns other than the two named are not read.
    """
    measured = docs.select(F.col(doc_id).alias("doc_id"), measures(F.col(text)).alias("m")).select("doc_id", "m.*")
    bits = [F.when(F.expr(failed), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
            for bit, failed in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def passes(rules: tuple[str, ...]) -> Column:
    """Whether a ledger row fails none of the given rules."""
    return F.col("failures").bitwiseAND(F.lit(mask(rules))) == 0


def ablation(rows: DataFrame, rules: tuple[str, ...]) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects.

    The second figure is what the policy would additionally keep without the
    rule.  The ledger is first reduced to one count per combination of bits.
    """
    failed = F.col("failures").bitwiseAND(F.lit(mask(rules)))
    combinations = rows.groupBy(failed.alias("failed")).agg(F.count("*").alias("n"))
    named = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(mask((rule,))).alias("bit")) for rule in rules])
    return (combinations.select("failed", "n", F.inline(named))
            .groupBy("rule")
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(0)).alias("only_this")))


def apply_quality_rules(spark: SparkSession, folder: str, policy: str = "v2") -> DataFrame:
    """Judge every document of the folder by a policy; the rest of the ledger follows the verdict."""
    return ledger(read(spark, folder, "documents")).select(
        "doc_id", *MEASURES[:5], (~passes(BASE)).alias("base_failed"),
        passes((*BASE, *POLICIES[policy])).alias("kept"), *MEASURES[5:], "failures")
