"""Input checks and cleaning of the raw event tables before cohort runs."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.codesets import CodeSets, filter_code_set
from ..operators.joins import join_small

# Quarantine reasons, in the order they are tested (first match wins).
REASONS = ["missing_person", "null_visit", "orphan_visit", "repeated_row"]
VALIDATED_TABLES = ["visit_occurrence", "measurement", "drug_exposure",
                    "procedure_occurrence", "condition_occurrence", "person"]


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows, distinct persons and null visit keys per table.

    Each table is read by two aggregates (one of them over the de-duplicated rows), whose
    single rows are stacked and merged by name. An empty table has a row of zeros.
    """
    parts = []
    for name, df in tables.items():
        has_person = "person_id" in df.columns
        has_visit = "visit_occurrence_id" in df.columns and name != "person"
        no = F.lit(None).cast("long")
        parts.append(df.agg(
            F.count(F.lit(1)).alias("row_count"),
            (F.countDistinct("person_id") if has_person else F.max(no)).alias("distinct_persons"),
            (F.count_if(F.col("visit_occurrence_id").isNull()) if has_visit else F.max(no)).alias("null_visit_rows"))
            .select(F.lit(name).alias("table_name"), "row_count", no.alias("distinct_rows"),
                    "distinct_persons", "null_visit_rows"))
        parts.append(df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
                     .select(F.lit(name).alias("table_name"), no.alias("row_count"), "distinct_rows",
                             no.alias("distinct_persons"), no.alias("null_visit_rows")))
    stacked = functools.reduce(DataFrame.unionByName, parts)
    return stacked.groupBy("table_name").agg(*[F.max(c).alias(c) for c in stacked.columns[1:]])


def dedup_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; rows differing in any column stay.

    A hash aggregate on all columns, combined map-side before the shuffle, so a
    group of many copies collapses locally.
    """
    return df.dropDuplicates()


def _exists(df: DataFrame, ids: DataFrame, col: str, flag: str) -> DataFrame:
    present = ids.select(col).where(F.col(col).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return join_small(df, present, col, "left")


def classify_distinct(name: str, df: DataFrame, person: DataFrame, visits: DataFrame) -> DataFrame:
    """Distinct rows of ``df`` with their copy count and first failing check.

    Copies of an id are whole-row repeats, so every check is made once per distinct
    row: ``__copies`` counts the copies (map-side combined, so a heavily repeated
    row never lands whole in one task) and ``__reason`` is the first failing check
    among missing person, null visit and orphan visit (null if none).
    """
    cols = df.columns
    out = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    cases = []
    if name != "person":
        out = _exists(out, person, "person_id", "__has_person")
        cases.append((F.col("__has_person").isNull(), "missing_person"))
    if name not in ("person", "visit_occurrence"):
        out = _exists(out, visits, "visit_occurrence_id", "__has_visit")
        cases.append((F.col("visit_occurrence_id").isNull(), "null_visit"))
        cases.append((F.col("__has_visit").isNull(), "orphan_visit"))
    expr = F.lit(None).cast("string")
    if cases:
        expr = None
        for cond, label in cases:
            expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return out.select(*cols, "__copies", expr.alias("__reason"))


def kept_rows(classified: DataFrame) -> DataFrame:
    """One copy of every row that passes all checks."""
    cols = [c for c in classified.columns if not c.startswith("__")]
    return classified.where(F.col("__reason").isNull()).select(*cols)


# Quarantined copies of one distinct row are generated in chunks of this size, so
# a row repeated very many times is expanded by many tasks.
EXPAND_CHUNK = 10_000


def quarantined_rows(classified: DataFrame) -> DataFrame:
    """Every quarantined copy with its reason: all copies of a failing row, and the
    second and later copies of a passing row as 'repeated_row'."""
    cols = [c for c in classified.columns if not c.startswith("__")]
    n = F.when(F.col("__reason").isNull(), F.col("__copies") - 1).otherwise(F.col("__copies"))
    reason = F.coalesce(F.col("__reason"), F.lit("repeated_row"))
    q = classified.select(*cols, reason.alias("reason"), n.alias("__n")).where(F.col("__n") > 0)
    chunks = q.select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("__n") - 1) / EXPAND_CHUNK)
                                                .cast("long"))).alias("__chunk"))
    size = F.least(F.lit(EXPAND_CHUNK), F.col("__n") - F.col("__chunk") * EXPAND_CHUNK)
    spread = chunks.repartition(F.col("__chunk"), *[F.col(c) for c in cols[:1]])
    return spread.select(*cols, "reason", F.explode(F.sequence(F.lit(1), size.cast("long"))).alias("__i")
                         ).drop("__i")


def quarantine_summary(classified: dict[str, DataFrame]) -> DataFrame:
    """(table_name, reason, row_count) of quarantined copies; zero counts omitted."""
    out = None
    for name, df in classified.items():
        n = F.when(F.col("__reason").isNull(), F.col("__copies") - 1).otherwise(F.col("__copies"))
        reason = F.coalesce(F.col("__reason"), F.lit("repeated_row"))
        part = (df.select(reason.alias("reason"), n.alias("__n")).where(F.col("__n") > 0)
                .groupBy("reason").agg(F.sum("__n").cast("long").alias("row_count"))
                .select(F.lit(name).alias("table_name"), "reason", "row_count"))
        out = part if out is None else out.unionByName(part)
    return out


def listed_lab_rows(measurement: DataFrame, codes: CodeSets, prefix: str = "lab_") -> DataFrame:
    """Distinct measurement rows whose concept is in a code set named ``prefix*``."""
    rows = filter_code_set(measurement, "measurement_concept_id", codes.codes_with_prefix(prefix))
    return dedup_rows(rows.select("measurement_id", "person_id", "visit_occurrence_id",
                                  "measurement_concept_id", "measurement_date", "value_as_number"))


def lab_percentiles(measurement: DataFrame, code_sets: DataFrame, codes: CodeSets,
                    prefix: str = "lab_", accuracy: int = 10_000) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles of each listed lab's
    positive values (each measurement id once), with the exact count.

    ``percentile_approx`` keeps a bounded sketch per set (rank error about
    1/accuracy of n), so a set with billions of rows needs no more memory.
    """
    rows = filter_code_set(measurement, "measurement_concept_id", codes.codes_with_prefix(prefix))
    rows = (rows.where(F.col("value_as_number").isNotNull() & (F.col("value_as_number") > 0))
            .select("measurement_id", "measurement_concept_id", "value_as_number")
            .dropDuplicates(["measurement_id"]))
    sets = (code_sets.where(F.col("set_name").startswith(prefix))
            .select("set_name", F.col("concept_id").alias("measurement_concept_id")).distinct())
    j = rows.join(F.broadcast(sets), "measurement_concept_id", "inner")
    qs = [0.01, 0.25, 0.5, 0.75, 0.99]
    agg = j.groupBy("set_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value_as_number", qs, accuracy).alias("q"))
    return agg.select("set_name", F.col("n").cast("long"),
                      *[F.col("q")[i].cast("double").alias(n)
                        for i, n in enumerate(["p01", "p25", "p50", "p75", "p99"])])
