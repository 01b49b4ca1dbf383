"""The wide cohort table: one row per supported visit (and distinct death date),
63 columns of demographics, labels, lab averages, organ scores, medication flags,
renal replacement and outcome.

``CohortBuild`` wires the steps together over one set of input tables. The small
cohort intermediates (procedure summary, cohort persons, index visits) are persisted
once and reused by every step; each is size-checked before it is broadcast into a
large fact-table scan, with a shuffle-join plan beyond the limit.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import bands as B
from ..operators.codesets import CodeSets
from ..operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast, materialize
from ..sources.omop import load_omop
from . import cohort, drugs, labs, outcome, scores

KEYS = ["person_id", "visit_occurrence_id"]
ROW_KEY = ["person_id", "visit_occurrence_id", "death_date"]

LABEL_COLUMNS = ["site_description", "gender", "race", "ethnicity", "age_category",
                 "ecmo_duration_category"]

# Output column order of the wide table.
WIDE_COLUMNS = [
    "person_id", "visit_occurrence_id", "patient_site", "site_description",
    "gender_concept_id", "gender", "race_concept_id", "race", "ethnicity_concept_id",
    "ethnicity", "age_at_admission", "age_category", "visit_start_date",
    "visit_ecmo_start_date", "visit_ecmo_end_date", "ecmo_duration_days",
    "ecmo_duration_category",
    "bmi_avg", "wbc_avg", "lactate_avg", "creatinine_avg", "ferritin_avg", "fibrin_avg",
    "crp_avg", "neutrophil_count_avg", "lymphocyte_count_avg", "neutrophil_lymphocyte_ratio",
    "pao2_avg", "fio2_avg", "pao2_fio2_ratio", "platelets_avg", "bilirubin_avg",
    "systolic_bp_avg", "diastolic_bp_avg", "map_avg",
    "sofa_respiratory_score", "sofa_coagulation_score", "sofa_liver_score",
    "sofa_neurological_score", "sofa_cardiovascular_score", "sofa_total_score",
    "sofa_components_available", "sofa_severity_category",
    *drugs.DRUG_COLUMNS, "received_crrt",
    "died", "death_date", "died_within_30_days_of_ecmo",
]


def label_columns() -> list:
    """Readable labels for site, sex, race, ethnicity, age band and duration band."""
    return [
        B.label_codes(F.col("patient_site"), B.SITE_LABELS, F.col("patient_site"))
        .alias("site_description"),
        B.label_codes(F.col("gender_concept_id"), B.GENDER_LABELS, B.GENDER_ELSE).alias("gender"),
        B.label_codes(F.col("race_concept_id"), B.RACE_LABELS, B.RACE_ELSE).alias("race"),
        B.label_codes(F.col("ethnicity_concept_id"), B.ETHNICITY_LABELS, B.ETHNICITY_ELSE)
        .alias("ethnicity"),
        B.age_category(F.col("age_at_admission")).alias("age_category"),
        B.duration_category(F.col("ecmo_duration_days")).alias("ecmo_duration_category")]


def demographic_labels(demo: DataFrame) -> DataFrame:
    return demo.select(*KEYS, *label_columns())


class CohortBuild:
    """All cohort steps over one set of input tables."""

    def __init__(self, tables: dict[str, DataFrame],
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS):
        self.tables = tables
        self.max_broadcast_rows = max_broadcast_rows
        self.codes = CodeSets.from_table(tables["code_sets"])

    @classmethod
    def from_path(cls, spark: SparkSession, base: str, **kw) -> "CohortBuild":
        return cls(load_omop(spark, base), **kw)

    def _small(self, df: DataFrame) -> bool:
        return fits_broadcast(df, self.max_broadcast_rows)

    # -- cohort selection ------------------------------------------------------
    @cached_property
    def summary(self) -> DataFrame:
        return materialize(cohort.procedure_visit_summary(
            self.tables["procedure_occurrence"], self.codes))

    @cached_property
    def persons(self) -> DataFrame:
        support = self.summary.where(F.col("support_start").isNotNull())
        return materialize(cohort.cohort_persons(
            self.tables["condition_occurrence"], self.summary, self.codes,
            broadcast_support=self._small(support)))

    @cached_property
    def persons_small(self) -> bool:
        return self._small(self.persons)

    @cached_property
    def index(self) -> DataFrame:
        return materialize(cohort.index_visits(self.summary, self.persons))

    @cached_property
    def index_small(self) -> bool:
        return self._small(self.index)

    # -- per-visit facts -------------------------------------------------------
    @cached_property
    def demographics(self) -> DataFrame:
        return cohort.visit_demographics(self.index, self.tables["person"],
                                         self.tables["visit_occurrence"], self.index_small)

    def labels(self) -> DataFrame:
        return demographic_labels(self.demographics)

    @cached_property
    def labs(self) -> DataFrame:
        return labs.lab_averages(self.tables["measurement"], self.index, self.codes,
                                 self.index_small)

    @cached_property
    def drug_flags(self) -> DataFrame:
        return drugs.visit_drug_flags(self.tables["drug_exposure"], self.index, self.codes,
                                      self.index_small)

    def crrt(self) -> DataFrame:
        return cohort.visit_crrt(self.index, self.summary)

    def scores(self, carry=()) -> DataFrame:
        return scores.organ_scores(self.labs, self.drug_flags, carry=carry)

    def deaths(self, policy: str = "all") -> DataFrame:
        return outcome.person_deaths(self.tables["death"], self.persons, self.persons_small, policy)

    def mortality(self, policy: str = "all") -> DataFrame:
        return outcome.mortality(self.demographics, self.deaths(policy))

    # -- the wide table --------------------------------------------------------
    def wide(self, death_policy: str = "all") -> DataFrame:
        """63-column wide table keyed by (person_id, visit_occurrence_id, death_date).

        All sides share the (person, visit) key, so one hash partitioning serves the
        chain of left joins; small sides are broadcast by adaptive execution. Scores are
        taken from the joined row, so each event table is aggregated once.
        """
        demo = self.demographics.select("*", *label_columns())
        facts = (demo.join(self.labs.withColumn("has_labs", F.lit(True)), KEYS, "left")
                 .join(self.drug_flags, KEYS, "left")
                 .join(self.crrt(), KEYS, "left"))
        # Visits without any listed lab have no scores.
        j = scores.with_scores(facts, facts.columns).withColumns(
            {c: F.when(F.col("has_labs"), F.col(c)) for c in scores.SCORE_COLUMNS})
        j = j.withColumn("sofa_severity_category",
                         F.coalesce("sofa_severity_category", F.lit(B.SEVERITY_MISSING)))
        j = j.withColumn("received_crrt", F.coalesce("received_crrt", F.lit(0)).cast("int"))
        no_death_cols = [c for c in WIDE_COLUMNS
                         if c not in ("died", "death_date", "died_within_30_days_of_ecmo")]
        j = j.select(*no_death_cols)
        return outcome.attach_mortality(j, self.deaths(death_policy)).select(*WIDE_COLUMNS)

    def unpersist(self) -> None:
        for name in ("summary", "persons", "index"):
            if name in self.__dict__:
                self.__dict__[name].unpersist()
