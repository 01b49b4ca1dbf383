"""Stays of support procedures that were recorded without a visit id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.codesets import filter_code_set
from ..operators.joins import join_small
from .cohort import SUPPORT_PROCEDURE
from .wide import CohortBuild


def recovered_visits(build: CohortBuild) -> DataFrame:
    """Each support procedure of a cohort person that lacks a visit id, with the number of that
    person's stays on its date and, if there is exactly one, its id.

    Stays without an end are still open. ``patient_was_lost`` marks persons without any index visit.
    """
    support = filter_code_set(build.tables["procedure_occurrence"], "procedure_concept_id", build.codes.codes(SUPPORT_PROCEDURE))
    loose = support.where("visit_occurrence_id is null").select("procedure_occurrence_id", "person_id", "procedure_date")
    loose = join_small(loose, build.persons, "person_id", "left_semi", build.persons_small).dropDuplicates(["procedure_occurrence_id"])
    stays = build.tables["visit_occurrence"].select(
        F.col("person_id").alias("patient"), F.col("visit_occurrence_id").alias("stay"), "visit_start_date", "visit_end_date")
    during = ((F.col("person_id") == F.col("patient")) & (F.col("visit_start_date") <= F.col("procedure_date"))
              & (F.col("visit_end_date").isNull() | (F.col("procedure_date") <= F.col("visit_end_date"))))
    found = loose.join(stays, during, "left")
    columns = ["procedure_occurrence_id", "person_id", "procedure_date"]
    matched = found.groupBy(*columns).agg(F.countDistinct("stay").alias("matching_stays"), F.min("stay").alias("stay"))
    known = build.index.select("person_id", F.lit(True).alias("known")).distinct()
    return matched.join(known, "person_id", "left").select(
        *columns, "matching_stays", F.when(F.col("matching_stays") == 1, F.col("stay")).alias("recovered_visit_id"),
        F.col("known").isNull().alias("patient_was_lost"))


def with_recovered_visits(procedures: DataFrame, recovered: DataFrame) -> DataFrame:
    """The procedure table with recovered visit ids filled in; known visit ids stay as they are."""
    ids = recovered.where("recovered_visit_id is not null").select("procedure_occurrence_id", "recovered_visit_id")
    filled = F.coalesce("visit_occurrence_id", "recovered_visit_id")
    return (join_small(procedures, ids, "procedure_occurrence_id", "left")
            .withColumn("visit_occurrence_id", filled).select(*procedures.columns))
