"""Cohort selection: who is in the research cohort, and when they were supported.

Persons qualify with at least one qualifying respiratory-failure condition and at
least one extracorporeal-support procedure (any visit, any date). Index visits are
the (person, visit) pairs of those persons' support procedures with a known visit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.codesets import CodeSets, filter_code_set, in_codes

KEYS = ["person_id", "visit_occurrence_id"]

QUALIFYING_CONDITION = "qualifying_condition"
SUPPORT_PROCEDURE = "ecmo_procedure"
RENAL_REPLACEMENT = "crrt"


def procedure_visit_summary(procedures: DataFrame, codes: CodeSets) -> DataFrame:
    """One row per (person, visit) with a support or renal-replacement procedure.

    A single scan of the procedure table serves the cohort test, the index visits and
    the renal-replacement flag: ``support_start``/``support_end`` are the first and
    last support dates (null if the visit had none) and ``received_crrt`` is 0/1.
    The visit id may be null (a run recorded without a visit).
    """
    support = codes.codes(SUPPORT_PROCEDURE)
    crrt = codes.codes(RENAL_REPLACEMENT)
    rows = filter_code_set(procedures, "procedure_concept_id", sorted(set(support) | set(crrt)))
    is_support = in_codes(F.col("procedure_concept_id"), support)
    is_crrt = in_codes(F.col("procedure_concept_id"), crrt)
    return (rows.groupBy(*KEYS)
            .agg(F.min(F.when(is_support, F.col("procedure_date"))).alias("support_start"),
                 F.max(F.when(is_support, F.col("procedure_date"))).alias("support_end"),
                 F.max(F.when(is_crrt, 1).otherwise(0)).alias("received_crrt")))


def cohort_persons(conditions: DataFrame, summary: DataFrame, codes: CodeSets,
                   broadcast_support: bool = True) -> DataFrame:
    """Distinct persons with a qualifying condition and a support procedure.

    The support-person list is small (a rare procedure) and is broadcast into the
    condition scan when the caller has checked its size; the condition table is
    never shuffled whole, only its surviving person ids.
    """
    support_persons = (summary.where(F.col("support_start").isNotNull())
                       .select("person_id").distinct())
    cond = filter_code_set(conditions, "condition_concept_id",
                           codes.codes(QUALIFYING_CONDITION)).select("person_id")
    right = F.broadcast(support_persons) if broadcast_support else support_persons
    return cond.join(right, "person_id", "left_semi").distinct()


def index_visits(summary: DataFrame, persons: DataFrame) -> DataFrame:
    """First/last support date and run length per visit of a cohort person."""
    visits = summary.where(F.col("support_start").isNotNull()
                           & F.col("visit_occurrence_id").isNotNull())
    return (visits.join(persons, "person_id", "left_semi")
            .select(*KEYS,
                    F.col("support_start").alias("visit_ecmo_start_date"),
                    F.col("support_end").alias("visit_ecmo_end_date"),
                    F.datediff("support_end", "support_start").cast("int")
                    .alias("ecmo_duration_days")))


def visit_crrt(index: DataFrame, summary: DataFrame) -> DataFrame:
    """0/1 renal-replacement flag per index visit (0 when none was recorded)."""
    crrt = summary.where(F.col("visit_occurrence_id").isNotNull()).select(*KEYS, "received_crrt")
    return (index.select(*KEYS).join(crrt, KEYS, "left")
            .select(*KEYS, F.coalesce("received_crrt", F.lit(0)).cast("int").alias("received_crrt")))


def visit_demographics(index: DataFrame, person: DataFrame, visits: DataFrame,
                       broadcast_index: bool) -> DataFrame:
    """Demographics of each index visit that has a person row and a visit row.

    ``age_at_admission`` counts calendar-year boundaries from 1 January of the birth
    year to the visit start, i.e. ``year(start) - year_of_birth``. While the index is small
    it filters the visit table where that is read, so only matching visits are shuffled.
    """
    idx = F.broadcast(index) if broadcast_index else index
    p = person.select("person_id", F.col("src_name").alias("patient_site"),
                      "gender_concept_id", "race_concept_id", "ethnicity_concept_id",
                      "year_of_birth")
    v = visits.select(*KEYS, "visit_start_date")
    if broadcast_index:
        v = v.join(F.broadcast(index.select(*KEYS)), KEYS, "left_semi")
    joined = idx.join(p, "person_id", "inner").join(v, KEYS, "inner")
    return joined.select(
        *KEYS, "patient_site", "gender_concept_id", "race_concept_id",
        "ethnicity_concept_id", "visit_start_date",
        (F.year("visit_start_date") - F.col("year_of_birth")).cast("int").alias("age_at_admission"),
        "visit_ecmo_start_date", "visit_ecmo_end_date", "ecmo_duration_days")
