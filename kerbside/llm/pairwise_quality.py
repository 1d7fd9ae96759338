"""Quality classifier learned from preference pairs.

A Bradley-Terry model says that document a is preferred to b with probability
sigmoid(s(a) - s(b)).  With a linear score s this is a logistic regression on
feature differences, fitted on all pairs of a good and a bad labelled document.
The learned scores are then cut at the quantile that equals the bad share of
the labelled rows.

A pair counts by its difference in score only.  So the labelled documents are
summed up by label and score, in narrow steps, and the sums of all pairs follow
from those of the steps: every pair counts, yet none is written down.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import WorkTables
from .tables import per_text, read

SPACES = b" \t\n\x0b\x0c\r"
DIGITS = b"0123456789"
CAPITALS = bytes(range(65, 91))
SMALL = bytes(range(97, 123))
STOPS = b".,;:?'\"()-"
MARKS = bytes(set(range(33, 127)) - set(DIGITS + CAPITALS + SMALL + STOPS))

FEATURES = ("length", "word_length", "capitals", "digits", "stops", "marks", "marked_words", "capital_words",
            "distinct_words", "repeated_lines", "line_words")

#: Scores are rounded to steps of this width while fitting, and cut off at this value.
STEP = 1 / 16
MOST = 30.0

#: Score at the learned cut: documents at or above it are predicted good.
CUT = 0.3


def features(text: str | None) -> tuple[float, ...]:
    """The values of FEATURES for one text; all but the two logarithms and lengths are shares."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words, size = raw.split(), max(len(raw), 1)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    n_words, n_lines = max(len(words), 1), max(len(lines), 1)
    without = lambda chars: len(raw) - len(raw.translate(None, chars))
    small, capitals = without(SMALL), without(CAPITALS)
    return (math.log1p(len(words)), min(len(raw) / n_words, 40.0), capitals / max(capitals + small, 1),
            without(DIGITS) / size, without(STOPS) / size, without(MARKS) / size,
            sum(word[-1] in MARKS for word in words) / n_words, sum(map(bytes.isupper, words)) / n_words,
            len(set(words)) / n_words, 1 - len(set(lines)) / n_lines, math.log1p(n_words / n_lines))


text_features = per_text(**dict.fromkeys(FEATURES, T.DoubleType()))(features)


def linear(weights: np.ndarray) -> Column:
    """The weighted sum of the feature columns."""
    return sum((F.col(name) * F.lit(float(w)) for name, w in zip(FEATURES, weights)), F.lit(0.0))


def sums_by_score(rows: DataFrame, weights: np.ndarray) -> dict[bool, tuple[np.ndarray, ...]]:
    """For good and bad rows: the scores reached, and the number, sums and product sums of their rows."""
    size = len(FEATURES)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    step = F.round(F.greatest(F.lit(-MOST), F.least(F.lit(MOST), linear(weights))) / STEP).cast("int")
    found = np.array(rows.groupBy(F.col("good").cast("int"), step).agg(
        F.count("*"), *[F.sum(name) for name in FEATURES],
        *[F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])) for i, j in pairs]).collect(), dtype=float)
    products = np.zeros((len(found), size, size))
    for at, (i, j) in enumerate(pairs, start=3 + size):
        products[:, i, j] = products[:, j, i] = found[:, at]
    return {good: (found[of, 1] * STEP, found[of, 2], found[of, 3:3 + size], products[of])
            for good in (True, False) for of in [found[:, 0] == good]}


def fit_pairs(rows: DataFrame, penalty: float = 1e-3, steps: int = 25) -> np.ndarray:
    """Weights of the linear score from standardised features and the label ``good``.

    Minimises the penalised logistic loss of the feature differences of all
    pairs of a good and a bad row by Newton steps; both kinds must occur.
    """
    w = np.zeros(len(FEATURES))
    for _ in range(steps):
        sums = sums_by_score(rows, w)
        (won, n_won, x_won, xx_won), (less, n_less, x_less, xx_less) = sums[True], sums[False]
        lost = 1 / (1 + np.exp(np.clip(won[:, None] - less[None, :], -MOST, MOST)))
        doubt, pairs = lost * (1 - lost), n_won.sum() * n_less.sum()
        gradient = penalty * w - ((lost @ n_less) @ x_won - (n_won @ lost) @ x_less) / pairs
        mixed = x_won.T @ doubt @ x_less
        curve = (np.tensordot(doubt @ n_less, xx_won, 1) + np.tensordot(n_won @ doubt, xx_less, 1) - mixed - mixed.T) / pairs
        change = np.linalg.solve(curve + penalty * np.eye(len(w)), gradient)
        w = w - change
        if np.abs(change).max() < 1e-3:
            break
    return w


def learn_quality(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Weights and cut of the score, learned from all labelled texts.

    ``labels`` has doc_id and label (1 good, 0 bad).  Without labelled texts of
    both kinds there is no pair, and all scores come out equal.  Only features,
    not texts, meet the labels.
    """
    work = WorkTables(docs.sparkSession)
    known = labels.where("label is not null").select("doc_id", (F.col("label") > 0.5).alias("good"))
    taught = work.save(docs.select("doc_id", text_features("text").alias("f")).join(known, "doc_id").select("f.*", "good"),
                       "labelled-features")
    n, n_bad, *spans = taught.agg(F.count("*"), F.count_if(~F.col("good")), *[F.avg(name) for name in FEATURES],
                                  *[F.stddev_pop(name) for name in FEATURES]).first()
    if not 0 < n_bad < n:
        work.close()
        return np.zeros(len(FEATURES)), 0.0
    centre, spread = np.array(spans[:len(FEATURES)]), np.array(spans[len(FEATURES):]) + 1e-9
    scaled = [((F.col(name) - F.lit(float(c))) / F.lit(float(s))).alias(name) for name, c, s in zip(FEATURES, centre, spread)]
    weights = fit_pairs(work.save(taught.select(*scaled, "good"), "scaled-features")) / spread
    # Between the best score of the bad share and the next one.
    around = F.percentile_approx(linear(weights), [n_bad / n - 0.5 / n, n_bad / n + 0.5 / n], 1_000_000)
    cut = float(np.mean(taught.agg(around).first()[0]))
    work.close()
    return weights, cut


def quality_score(texts: Column, model: tuple[np.ndarray, float]) -> Column:
    """The logistic of the linear score, shifted so that the model's cut maps to CUT."""
    weights, cut = model

    @F.pandas_udf(T.DoubleType())
    def score(part: pd.Series) -> pd.Series:
        values = np.array([features(text) for text in part], dtype=float).reshape(-1, len(FEATURES))
        odds = np.exp(np.clip(values @ weights - cut, -30, 30)) * CUT / (1 - CUT)
        return pd.Series(odds / (1 + odds))

    return score(texts)


def rank_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text from 0 to 1; at or above CUT it is predicted good.

    The score depends on nothing but the text.  Null texts score as empty ones;
    without labels of both kinds all scores are equal to CUT.  Returns doc_id,
    score and predicted, one row per input row.
    """
    return (docs.select("doc_id", quality_score(F.col("text"), learn_quality(docs, labels)).alias("score"))
            .withColumn("predicted", (F.col("score") >= CUT).cast("int")))


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all ids, never used for learning."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def taught_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's quality labels outside the held-out fifth."""
    return read(spark, folder, "labels").where(~held_out(F.col("doc_id"))).withColumn("label", F.col("quality"))


def classify_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of the folder, learning from the labels outside the held-out fifth."""
    ranked = rank_quality(read(spark, folder, "documents"), taught_labels(spark, folder))
    return ranked.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
