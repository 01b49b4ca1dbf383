"""Threshold curves and areas on a prediction table.

A prediction table has one row per scored row with a 0/1 label and a numeric score
(higher = more likely 1), plus grouping columns such as ``model`` or ``fold``. All
curves start from a per-(group, distinct score) histogram, so tied scores form one
point, and cumulative counts come from the distributed running-sum operator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ordered import exact_median, running_sums


def score_histogram(preds: DataFrame, by: Sequence[str], label: str = "label",
                    score: str = "score") -> DataFrame:
    """Positives and negatives per (group, distinct non-null score)."""
    return (preds.where(F.col(score).isNotNull() & F.col(label).isNotNull())
            .groupBy(*by, F.col(score).cast("double").alias("threshold"))
            .agg(F.sum((F.col(label) == 1).cast("long")).alias("pos"),
                 F.sum((F.col(label) != 1).cast("long")).alias("neg")))


def cumulative_counts(preds: DataFrame, by: Sequence[str], label: str = "label",
                      score: str = "score") -> DataFrame:
    """Histogram plus counts of rows scoring at or above each threshold, and the
    group's class totals ``P`` and ``N``."""
    hist = score_histogram(preds, by, label, score)
    cum = running_sums(hist, by, [F.col("threshold").desc()], ["pos", "neg"])
    totals = hist.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return cum.join(F.broadcast(totals) if len(by) <= 2 else totals, list(by), "inner")


def _rate(num, den):
    return F.when(den > 0, num / den).cast("double")


def roc_points(preds: DataFrame, by: Sequence[str] = ("model",), label: str = "label",
               score: str = "score") -> DataFrame:
    """(group, threshold, fpr, tpr) at every distinct score plus a (null, 0, 0) start."""
    by = list(by)
    c = cumulative_counts(preds, by, label, score)
    pts = c.select(*by, "threshold", _rate(F.col("cum_neg"), F.col("N")).alias("fpr"),
                   _rate(F.col("cum_pos"), F.col("P")).alias("tpr"))
    start = (c.select(*by).distinct()
             .select(*by, F.lit(None).cast("double").alias("threshold"),
                     F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")))
    return pts.unionByName(start)


def roc_auc(preds: DataFrame, by: Sequence[str] = ("model",), label: str = "label",
            score: str = "score") -> DataFrame:
    """Area under the ROC curve per group, ties counted half (the trapezoid area).

    AUC = sum over thresholds of neg_t * (positives scoring above t + pos_t / 2),
    divided by P * N; null when a class is missing.
    """
    by = list(by)
    c = cumulative_counts(preds, by, label, score)
    above = F.col("cum_pos") - F.col("pos")
    agg = c.groupBy(*by).agg(
        F.sum(F.col("neg") * (above + F.col("pos") / 2)).alias("__u"),
        F.first("P").alias("positives"), F.first("N").alias("negatives"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("__u") / (F.col("positives") * F.col("negatives")))
    return agg.select(*by, auc.cast("double").alias("auc"),
                      F.col("positives").cast("long").alias("positives"),
                      F.col("negatives").cast("long").alias("negatives"))


def class_medians(preds: DataFrame, by: Sequence[str], label: str = "label",
                  score: str = "score") -> DataFrame:
    """Exact median score of each class per group: columns ``median_1``, ``median_0``."""
    by = list(by)
    rows = preds.where(F.col(score).isNotNull()).select(
        *by, (F.col(label) == 1).cast("int").alias("__cls"), F.col(score).cast("double").alias("__s"))
    med = exact_median(rows, [*by, "__cls"], "__s")
    return (med.groupBy(*by)
            .agg(F.max(F.when(F.col("__cls") == 1, F.col("median"))).alias("median_1"),
                 F.max(F.when(F.col("__cls") == 0, F.col("median"))).alias("median_0")))


def roc_auc_auto(preds: DataFrame, by: Sequence[str] = ("model",), label: str = "label",
                 score: str = "score") -> DataFrame:
    """AUC with the direction chosen from class medians: '<' when the median score
    of label-1 rows is at least that of label-0 rows (higher means 1), else '>'
    (the area of the reversed score, 1 - auc)."""
    by = list(by)
    auc = roc_auc(preds, by, label, score)
    med = class_medians(preds, by, label, score)
    j = auc.join(med, by, "left")
    up = F.col("median_1") >= F.col("median_0")
    direction = F.when(up | F.col("median_1").isNull() | F.col("median_0").isNull(),
                       F.lit("<")).otherwise(F.lit(">"))
    value = F.when(direction == "<", F.col("auc")).otherwise(1 - F.col("auc"))
    return j.select(*by, direction.alias("direction"), value.cast("double").alias("auc"))


def pr_points(preds: DataFrame, by: Sequence[str] = ("model",), label: str = "label",
              score: str = "score") -> DataFrame:
    """Precision and recall at every distinct threshold, an end row (null, 1, 0), and
    the chance level (share of label 1) on every row of the group."""
    by = list(by)
    c = cumulative_counts(preds, by, label, score)
    chance = _rate(F.col("P"), F.col("P") + F.col("N"))
    pts = c.select(*by, "threshold",
                   _rate(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg")).alias("precision"),
                   _rate(F.col("cum_pos"), F.col("P")).alias("recall"), chance.alias("chance"))
    end = (c.select(*by, chance.alias("chance")).distinct()
           .select(*by, F.lit(None).cast("double").alias("threshold"),
                   F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"), "chance"))
    return pts.unionByName(end)


def average_precision(preds: DataFrame, by: Sequence[str] = ("model",), label: str = "label",
                      score: str = "score") -> DataFrame:
    """Step-wise average precision: sum of (recall step) * precision, no interpolation."""
    by = list(by)
    c = cumulative_counts(preds, by, label, score)
    term = (F.col("pos") / F.col("P")) * (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg")))
    agg = c.groupBy(*by).agg(F.sum(F.when(F.col("P") > 0, term)).alias("ap"),
                             F.first("P").alias("__p"))
    return agg.select(*by, F.when(F.col("__p") > 0, F.col("ap")).cast("double").alias("ap"))


def binned_auc(preds: DataFrame, by: Sequence[str] = ("model",), label: str = "label",
               score: str = "score", digits: int = 4) -> DataFrame:
    """Approximate AUC from a histogram of scores rounded to ``digits`` significant
    digits.

    Relative-precision bins keep their resolution whatever the score range (an
    outlier or sentinel value does not collapse the other bins) and their number
    is bounded by the precision, not by the row count. Pairs that share a bin count
    half, so only pairs agreeing in their leading digits contribute error.
    """
    by = list(by)
    s = F.col(score).cast("double")
    step = F.pow(F.lit(10.0), F.floor(F.log10(F.abs(s))) - (digits - 1))
    binned_score = F.when(s == 0, F.lit(0.0)).otherwise(F.signum(s) * step * F.round(F.abs(s) / step))
    rows = preds.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    binned = rows.select(*by, binned_score.alias(score), F.col(label))
    return roc_auc(binned, by, label, score).select(*by, "auc")
