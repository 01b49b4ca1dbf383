"""Survival of supported patients from the first day of support."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .wide import CohortBuild

# Dates that show a patient was still observed.
OBSERVED = {
    "visit_occurrence": ("visit_start_date", "visit_end_date"),
    "condition_occurrence": ("condition_start_date",),
    "procedure_occurrence": ("procedure_date",),
    "measurement": ("measurement_date",),
    "drug_exposure": ("drug_exposure_start_date",),
}


def last_observed(build: CohortBuild) -> DataFrame:
    """Latest recorded date of each cohort person, in whatever table and visit."""
    persons = F.broadcast(build.persons) if build.persons_small else build.persons
    latest = []
    for table, dates in OBSERVED.items():
        seen = F.greatest(*dates) if len(dates) > 1 else F.col(dates[0])
        rows = build.tables[table].select("person_id", seen.alias("seen")).join(persons, "person_id", "left_semi")
        latest.append(rows.groupBy("person_id").agg(F.max("seen").alias("seen")))
    return reduce(DataFrame.unionByName, latest).groupBy("person_id").agg(F.max("seen").alias("last_observed"))


def survival_curve(build: CohortBuild) -> DataFrame:
    """Product-limit survival by day since support began, for all patients and by severity.

    Each person counts once, with the first supported stay, and leaves by death or, if none is
    recorded, on the last day on which anything was. Deaths before support are left out.
    """
    start = F.col("visit_ecmo_start_date").alias("start")
    first = build.wide(death_policy="earliest").groupBy("person_id").agg(
        F.min(F.struct(start, "visit_occurrence_id", "sofa_severity_category", "death_date")).alias("stay"))
    leaving = (first.select("person_id", "stay.*").where("death_date is null or death_date >= start")
               .join(last_observed(build), "person_id", "left"))
    by_day = leaving.select(
        F.explode(F.array(F.lit("all"), "sofa_severity_category")).alias("severity"),
        F.datediff(F.coalesce("death_date", "last_observed"), "start").alias("day"),
        F.col("death_date").isNotNull().cast("long").alias("died"))
    counts = by_day.groupBy("severity", "day").agg(F.sum("died").alias("deaths"), F.sum(1 - F.col("died")).alias("censored"))
    # At most one row for each day remains in a band.
    days = Window.partitionBy("severity").orderBy("day")
    later = days.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = counts.withColumn("at_risk", F.sum(F.col("deaths") + F.col("censored")).over(later))
    survived = F.product(1 - F.col("deaths") / F.col("at_risk")).over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return at_risk.select("severity", "day", "at_risk", "deaths", "censored", survived.alias("survival"))
