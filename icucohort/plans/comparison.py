"""How far the patients of two cohorts differ in the variables that both have."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..prep.frame import numeric_columns

CODE_COLUMNS = ("gender_concept_id", "race_concept_id", "ethnicity_concept_id")


def _number_moments(cohort: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Known values, mean and standard deviation of each column; NaN is unknown."""
    cells = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("value")) for c in columns])
    long = cohort.select(F.inline(cells)).withColumn("value", F.when(~F.isnan("value"), F.col("value")))
    return long.groupBy("variable").agg(F.count("value").alias("known"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))


def _code_counts(cohort: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows of each code of each column, and rows with any code."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("code")) for c in columns])
    counts = cohort.select(F.inline(cells)).where("code is not null").groupBy("column", "code").agg(F.count("*").alias("rows"))
    return counts, counts.groupBy("column").agg(F.sum("rows").alias("known"))


def _code_moments(codes: DataFrame, counts: DataFrame, known: DataFrame) -> DataFrame:
    """Moments of one 0/1 variable for each code, from counts alone."""
    n, share = F.col("known"), F.coalesce("rows", F.lit(0)) / F.col("known")
    return codes.join(counts, ["column", "code"], "left").join(known, "column", "left").select(
        F.concat_ws("_", "column", "code").alias("variable"), F.coalesce(n, F.lit(0)).alias("known"), share.alias("mean"),
        F.when(n > 1, F.sqrt(n * share * (1 - share) / (n - 1))).alias("sd"))


def compare_cohorts(a: DataFrame, b: DataFrame, ignored: Sequence[str]) -> DataFrame:
    """Mean, standard deviation and standardised difference of every shared numeric column.

    Both frames have one row for each stay. Concept columns give one 0/1 variable for each code
    found in either cohort. A variable without a known value in a cohort keeps its row.
    """
    shared = [c for c in numeric_columns(a, exclude=ignored) if c in numeric_columns(b, exclude=ignored)]
    codes, numbers = [c for c in shared if c in CODE_COLUMNS], [c for c in shared if c not in CODE_COLUMNS]
    counted = [_code_counts(cohort, codes) for cohort in (a, b)]
    found = counted[0][0].select("column", "code").union(counted[1][0].select("column", "code")).distinct()
    names = a.sparkSession.createDataFrame([(c,) for c in numbers], "variable string").unionByName(
        found.select(F.concat_ws("_", "column", "code").alias("variable")))
    for side, cohort, counts in (("a", a, counted[0]), ("b", b, counted[1])):
        moments = _number_moments(cohort, numbers).unionByName(_code_moments(found, *counts))
        names = names.join(moments.select("variable", *[F.col(c).alias(f"{c}_{side}") for c in ("known", "mean", "sd")]), "variable", "left")
    pooled = F.sqrt((F.col("sd_a") ** 2 + F.col("sd_b") ** 2) / 2)
    return names.fillna(0, ["known_a", "known_b"]).select(
        "variable", "known_a", "known_b", "mean_a", "mean_b", "sd_a", "sd_b",
        F.when(pooled > 0, (F.col("mean_b") - F.col("mean_a")) / pooled).alias("std_difference"))
