"""Confusion counts, classification report, fold summaries and champion choice."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ordered import exact_median
from ..functions.rounding import round_half_up


def predict_at_median(preds: DataFrame, by: Sequence[str] = ("model",),
                      score: str = "score", name: str = "prediction") -> DataFrame:
    """Prediction 1 where the score is at least the group's exact median score."""
    by = list(by)
    med = exact_median(preds, by, score).select(*by, F.col("median").alias("__median"))
    j = preds.where(F.col(score).isNotNull()).join(F.broadcast(med) if len(by) <= 2 else med, by, "inner")
    return j.select(*preds.columns, (F.col(score) >= F.col("__median")).cast("int").alias(name))


def confusion_matrix(preds: DataFrame, by: Sequence[str] = ("model",), label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Counts of (actual, predicted) per group; all four cells present."""
    by = list(by)
    counts = (preds.groupBy(*by, F.col(label).cast("int").alias("actual"),
                            F.col(prediction).cast("int").alias("predicted"))
              .agg(F.count(F.lit(1)).alias("count")))
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"))
                      for a in (0, 1) for p in (0, 1)])
    grid = (preds.select(*by).distinct().select(*by, F.explode(cells).alias("c"))
            .select(*by, "c.actual", "c.predicted"))
    return (grid.join(counts, [*by, "actual", "predicted"], "left")
            .select(*by, "actual", "predicted",
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def _div0(a, b):
    return F.when(b > 0, a / b).otherwise(F.lit(0.0))


def classification_report(confusion: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Precision, recall, F1 and support per class, macro and weighted averages, and
    accuracy, from a four-cell confusion table. Undefined ratios are 0."""
    by = list(by)
    cell = {(a, p): F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("count"))
                          .otherwise(0)) for a in (0, 1) for p in (0, 1)}
    wide = confusion.groupBy(*by).agg(*[v.alias(f"c{a}{p}") for (a, p), v in cell.items()])
    rows = []
    for k in (0, 1):
        tp = F.col(f"c{k}{k}")
        pred_k = F.col(f"c0{k}") + F.col(f"c1{k}")
        act_k = F.col(f"c{k}0") + F.col(f"c{k}1")
        prec, rec = _div0(tp, pred_k), _div0(tp, act_k)
        rows.append((str(k), prec, rec, _div0(2 * prec * rec, prec + rec), act_k))
    total = F.col("c00") + F.col("c01") + F.col("c10") + F.col("c11")
    macro = tuple((rows[0][i] + rows[1][i]) / 2 for i in (1, 2, 3))
    weighted = tuple(_div0(rows[0][i] * rows[0][4] + rows[1][i] * rows[1][4], total) for i in (1, 2, 3))
    acc = _div0(F.col("c00") + F.col("c11"), total)
    entries = [F.struct(F.lit(name).alias("class"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("long").alias("support"))
               for name, p, r, f, s in [*rows, ("macro avg", *macro, total),
                                        ("weighted avg", *weighted, total),
                                        ("accuracy", acc, acc, acc, total)]]
    return (wide.select(*by, F.explode(F.array(*entries)).alias("e"))
            .select(*by, "e.class", "e.precision", "e.recall", "e.f1", "e.support"))


def fold_summary(fold_auc: DataFrame, by: Sequence[str] = ("model",), value: str = "auc",
                 digits: int = 3) -> DataFrame:
    """Mean, median and sample sd of per-fold values, rounded half away from zero.

    The input has one row per fold (a handful per group), so the exact median is a
    plain aggregate here.
    """
    by = list(by)
    v = F.col(value)
    agg = (fold_auc.where(v.isNotNull()).groupBy(*by)
           .agg(F.avg(v).alias("m"), F.median(v).alias("md"), F.stddev_samp(v).alias("sd"),
                F.count(F.lit(1)).alias("folds")))
    return agg.select(*by, round_half_up(F.col("m"), digits).alias(f"mean_{value}"),
                      round_half_up(F.col("md"), digits).alias(f"median_{value}"),
                      round_half_up(F.col("sd"), digits).alias(f"sd_{value}"),
                      F.col("folds").cast("long").alias("folds"))


def tukey_five_numbers(fold_auc: DataFrame, by: Sequence[str] = ("model",),
                       value: str = "auc") -> DataFrame:
    """Minimum, Tukey hinges, median and maximum per group (box-plot data).

    Hinges are the medians of the lower and upper halves, the middle value belonging
    to both halves for an odd count. Groups hold one value per fold (bounded by the
    fold count), so the sorted values of a group are gathered in one array.
    """
    by = list(by)
    arr = F.sort_array(F.collect_list(F.col(value).cast("double")))
    s = fold_auc.where(F.col(value).isNotNull()).groupBy(*by).agg(arr.alias("v"))
    n = F.size("v")

    def at(i):  # 1-based element of the sorted values
        return F.element_at("v", i.cast("int"))

    def med(lo, hi):  # median of v[lo..hi], 1-based inclusive
        cnt = hi - lo + 1
        a = lo + F.floor((cnt - 1) / 2)
        b = lo + F.floor(cnt / 2)
        return (at(a) + at(b)) / 2

    half = F.floor((n + 1) / 2)
    return s.select(*by, at(F.lit(1)).alias("min_auc"),
                    med(F.lit(1), half).alias("lower_hinge"),
                    med(F.lit(1), n).alias("median_auc"),
                    med(n - half + 1, n).alias("upper_hinge"),
                    at(n).alias("max_auc"))


def champion(scores: DataFrame, order: Sequence[str], name: str = "model",
             value: str = "auc") -> DataFrame:
    """The entry with the strictly largest value; ties go to the earliest in
    ``order``; null values never win. One row (champion, value)."""
    rank = F.array_position(F.array(*[F.lit(o) for o in order]), F.col(name))
    cand = scores.where(F.col(value).isNotNull()).select(
        F.col(name).alias("champion"), F.col(value).cast("double").alias(value),
        rank.alias("__order"))
    best = F.max_by(F.struct("champion", value), F.struct(F.col(value), -F.col("__order")))
    return cand.agg(best.alias("b")).select("b.champion", f"b.{value}")
