"""Organ-failure scores for every day of support."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.codesets import filter_code_set
from . import labs
from .cohort import KEYS
from .scores import with_scores
from .wide import CohortBuild

DAY_KEYS = [*KEYS, "day"]
SCORED_LABS = ["systolic_bp_avg", "diastolic_bp_avg", "pao2_avg", "fio2_avg", "platelets_avg", "bilirubin_avg"]
VASOPRESSOR = "drug_any_vasopressor"


def daily_labs(build: CohortBuild) -> DataFrame:
    """Lab averages of each index visit and calendar day with a usable value."""
    rows = labs.qualifying_rows(build.tables["measurement"], build.codes).select(
        "measurement_id", *KEYS, F.col("measurement_date").alias("day"), "measurement_concept_id", "value_as_number")
    rows, visits = rows.where("day is not null"), build.index.select(*KEYS)
    if build.index_small:
        rows = rows.join(F.broadcast(visits), KEYS, "left_semi")
    raw = labs.raw_averages(labs.dedup_measurements(rows), build.codes, keys=DAY_KEYS)
    if not build.index_small:
        raw = raw.join(visits, KEYS, "left_semi")
    return labs.finish_averages(raw, keys=DAY_KEYS).select(*DAY_KEYS, *SCORED_LABS)


def vasopressor_days(build: CohortBuild) -> DataFrame:
    """Support days on which a vasopressor ran; an exposure without an end lasts one day."""
    given = filter_code_set(build.tables["drug_exposure"], "drug_concept_id", build.codes.codes(VASOPRESSOR))
    first = F.col("drug_exposure_start_date")
    given = given.select(*KEYS, first.alias("first"), F.coalesce("drug_exposure_end_date", first).alias("last")).distinct()
    run = F.broadcast(build.index) if build.index_small else build.index
    shared = given.join(run, KEYS).select(*KEYS, F.greatest("first", "visit_ecmo_start_date").alias("first"),
                                          F.least("last", "visit_ecmo_end_date").alias("last"))
    return (shared.where("first <= last").distinct()
            .select(*KEYS, F.explode(F.sequence("first", "last")).alias("day")).distinct())


def daily_organ_scores(build: CohortBuild) -> DataFrame:
    """One row for each index visit and day of support, also for days without data.

    A day without a value of a lab takes that of the latest earlier day of the visit, also from
    before support; later rows never change a day. The total is null if no score is known.
    """
    days = build.index.select(*KEYS, F.explode(F.sequence("visit_ecmo_start_date", "visit_ecmo_end_date")).alias("day"),
                              F.col("visit_ecmo_start_date").alias("support_start"))
    # One row for each day, so a visit's window stays small however often it was measured.
    so_far = Window.partitionBy(*KEYS).orderBy("day")
    known = days.join(daily_labs(build), DAY_KEYS, "full").withColumns(
        {c: F.last(c, ignorenulls=True).over(so_far) for c in SCORED_LABS})
    pressor = vasopressor_days(build).withColumn("received_any_vasopressor", F.lit(1))
    facts = (known.where("support_start is not null").join(pressor, DAY_KEYS, "left").fillna(0, ["received_any_vasopressor"])
             .withColumn("support_day", F.datediff("day", "support_start")))
    scored = with_scores(facts, [*DAY_KEYS, "support_day"])
    return scored.select(
        *DAY_KEYS, "support_day", "map_avg", "pao2_fio2_ratio", "sofa_respiratory_score", "sofa_coagulation_score",
        "sofa_liver_score", "sofa_cardiovascular_score",
        F.when(F.col("sofa_components_available") > 0, F.col("sofa_total_score")).alias("sofa_total_score"),
        "sofa_components_available")
