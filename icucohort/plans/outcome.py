"""Mortality outcome per index visit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["person_id", "visit_occurrence_id"]
WINDOW_DAYS = 30


def person_deaths(death: DataFrame, persons: DataFrame, broadcast_persons: bool,
                  policy: str = "all") -> DataFrame:
    """Distinct death dates of cohort persons.

    ``policy="all"`` keeps every distinct recorded date (conflicting records give
    several rows); ``"earliest"`` keeps one date per person.
    """
    p = F.broadcast(persons) if broadcast_persons else persons
    d = (death.where(F.col("death_date").isNotNull()).select("person_id", "death_date")
         .join(p, "person_id", "left_semi"))
    if policy == "earliest":
        return d.groupBy("person_id").agg(F.min("death_date").alias("death_date"))
    if policy == "all":
        return d.distinct()
    raise ValueError(f"unknown death policy {policy!r}")


def attach_mortality(visits: DataFrame, deaths: DataFrame,
                     window_days: int = WINDOW_DAYS) -> DataFrame:
    """``visits`` plus died, death_date and death within [support start, support end
    + window], both ends inclusive; one row per visit and death date."""
    j = visits.join(deaths, "person_id", "left")
    dd = F.col("death_date")
    within = (F.when(dd.isNull(), F.lit(None))
              .when(dd.between(F.col("visit_ecmo_start_date"),
                               F.date_add("visit_ecmo_end_date", window_days)), 1)
              .otherwise(0)).cast("int")
    return j.select(*visits.columns, dd.isNotNull().cast("int").alias("died"), dd.alias("death_date"),
                    within.alias("died_within_30_days_of_ecmo"))


def mortality(demographics: DataFrame, deaths: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Death flag, date and in-window death per visit-demographics row."""
    base = demographics.select(*KEYS, "visit_ecmo_start_date", "visit_ecmo_end_date")
    return attach_mortality(base, deaths, window_days).select(
        *KEYS, "died", "death_date", "died_within_30_days_of_ecmo")
