"""What a cohort study reports first: attrition, measurement coverage and baseline characteristics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.codesets import filter_code_set
from ..operators.ordered import exact_median
from .cohort import KEYS, QUALIFYING_CONDITION
from .wide import CohortBuild


def attrition(build: CohortBuild) -> DataFrame:
    """Persons and visits left after each selection step, always five rows."""
    conditions = filter_code_set(build.tables["condition_occurrence"], "condition_concept_id", build.codes.codes(QUALIFYING_CONDITION))
    with_bmi = build.demographics.join(build.labs.where("bmi_avg is not null").select(*KEYS), KEYS, "left_semi")
    steps = [("qualifying_condition", conditions, False), ("support_procedure", build.persons, False),
             ("known_visit", build.index, True), ("person_and_visit_row", build.demographics, True), ("known_bmi", with_bmi, True)]
    counted = None
    for i, (stage, rows, by_visit) in enumerate(steps, 1):
        visits = F.countDistinct(*KEYS) if by_visit else F.lit(None).cast("long")
        row = rows.agg(F.countDistinct("person_id").alias("persons"), visits.alias("visits"))
        row = row.select(F.lit(i).alias("step"), F.lit(stage).alias("stage"), "persons", "visits")
        counted = row if counted is None else counted.unionByName(row)
    before = F.lag("persons").over(Window.orderBy("step"))  # five rows
    return counted.withColumn("persons_lost", before - F.col("persons"))


def measurement_coverage(build: CohortBuild) -> DataFrame:
    """For each listed or recorded measurement code, how many patients and visits have a usable value.

    A value is usable above 0. Rows delivered twice count once; listed codes without a row
    are shown with zeros.
    """
    base = build.demographics.select(*KEYS)
    n_visits = base.count()
    listed = build.codes.codes_with_prefix("lab_")
    value = F.col("value_as_number")
    usable = F.coalesce((value > 0) & ~F.isnan(value), F.lit(False)).cast("long")
    rows = build.tables["measurement"].join(F.broadcast(base) if build.index_small else base, KEYS, "left_semi")
    rows = rows.select("measurement_concept_id", *KEYS, "measurement_id", usable.alias("usable")).distinct()
    by_visit = rows.groupBy("measurement_concept_id", *KEYS).agg(F.count("*").alias("recorded"), F.sum("usable").alias("usable"))
    found = by_visit.groupBy("measurement_concept_id").agg(
        F.sum("recorded").alias("recorded"), F.sum("usable").alias("usable"),
        F.countDistinct(F.when(F.col("usable") > 0, F.col("person_id"))).alias("patients"),
        F.count(F.when(F.col("usable") > 0, 1)).alias("visits"))
    named = build.demographics.sparkSession.createDataFrame([(c, True) for c in listed], "measurement_concept_id long, listed boolean")
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return found.join(named, "measurement_concept_id", "full").select(
        "measurement_concept_id", F.coalesce("listed", F.lit(False)).alias("listed"),
        *map(zero, ("recorded", "usable", "patients", "visits")),
        (F.coalesce("visits", F.lit(0)) / F.lit(n_visits or None)).cast("double").alias("visit_share"))


OUTCOMES = ("all", "died", "alive")
CATEGORIES = ("gender", "race", "ethnicity", "age_category", "ecmo_duration_category", "sofa_severity_category")
NUMBERS = ("age_at_admission", "ecmo_duration_days", "sofa_total_score")


def _long(frame: DataFrame, columns: list[str], kind: str, name: str) -> DataFrame:
    """One row for each outcome, row and column: ``outcome``, ``variable`` and the value as ``name``."""
    outcome = F.explode(F.array(F.lit("all"), F.when(F.col("died") == 1, "died").otherwise("alive")))
    cells: Column = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).cast(kind).alias(name)) for c in columns])
    return frame.select(outcome.alias("outcome"), cells.alias("cells")).select("outcome", F.inline("cells"))


def baseline_table(frame: DataFrame) -> DataFrame:
    """Baseline characteristics of a wide cohort frame with one row for each visit, by outcome.

    The frame is read several times. Numbers have mean, standard deviation and exact median;
    categories have a row for each level found anywhere, also where an outcome lacks it.
    """
    spark = frame.sparkSession
    numbers = [c for c in frame.columns if c in NUMBERS or c.endswith(("_avg", "_ratio"))]
    categories = [c for c in frame.columns if c in CATEGORIES or c.startswith("received_")]
    every = spark.createDataFrame([(o, v) for o in OUTCOMES for v in [*numbers, *categories]], "outcome string, variable string")
    of = lambda names: F.broadcast(every.where(F.col("variable").isin(names)))

    values = _long(frame, numbers, "double", "value")
    moments = values.groupBy("outcome", "variable").agg(
        F.count("value").alias("known"), F.count(F.when(F.col("value").isNull(), 1)).alias("missing"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))
    medians = exact_median(values, ["outcome", "variable"], "value").drop("n")
    none = lambda kind, name: F.lit(None).cast(kind).alias(name)
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    told = of(numbers).join(moments, ["outcome", "variable"], "left").join(medians, ["outcome", "variable"], "left").select(
        "outcome", "variable", none("string", "level"), zero("known"), zero("missing"), "mean",
        F.when(F.col("known") > 1, F.col("sd")).alias("sd"), "median", none("long", "level_count"), none("double", "share"))

    counts = _long(frame, categories, "string", "level").groupBy("outcome", "variable", "level").count()
    totals = counts.groupBy("outcome", "variable").agg(
        F.sum(F.when(F.col("level").isNotNull(), F.col("count"))).alias("known"),
        F.sum(F.when(F.col("level").isNull(), F.col("count"))).alias("missing"))
    levels = counts.where("outcome = 'all' and level is not null").select("variable", "level")
    named = levels.join(of(categories), "variable").join(totals, ["outcome", "variable"], "left").join(
        counts, ["outcome", "variable", "level"], "left")
    return told.unionByName(named.select(
        "outcome", "variable", "level", zero("known"), zero("missing"), none("double", "mean"), none("double", "sd"),
        none("double", "median"), F.coalesce("count", F.lit(0)).alias("level_count"),
        F.when(F.col("known") > 0, F.coalesce("count", F.lit(0)) / F.col("known")).alias("share")))
