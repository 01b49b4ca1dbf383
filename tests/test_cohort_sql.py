"""Cohort jobs against independently written DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from icucohort import jobs
from icucohort.sql import reference as R
from oracle import assert_same_rows

CASES = [
    (jobs.cohort_persons, R.COHORT_PERSONS_SQL),
    (jobs.index_visits, R.INDEX_VISITS_SQL),
    (jobs.visit_demographics, R.VISIT_DEMOGRAPHICS_SQL),
    (jobs.demographic_labels, R.DEMOGRAPHIC_LABELS_SQL),
    (jobs.lab_averages, R.LAB_AVERAGES_SQL),
    (jobs.visit_drug_flags, R.VISIT_DRUG_FLAGS_SQL),
    (jobs.visit_crrt, R.VISIT_CRRT_SQL),
    (jobs.organ_scores, R.ORGAN_SCORES_SQL),
    (jobs.mortality, R.MORTALITY_SQL),
    (jobs.cohort_wide, R.COHORT_WIDE_SQL),
    (jobs.cohort_wide_earliest_death, R.COHORT_WIDE_EARLIEST_DEATH_SQL),
    (jobs.site_patient_counts, R.SITE_PATIENT_COUNTS_SQL),
    (jobs.recovered_support_visits, R.RECOVERED_SUPPORT_VISITS_SQL),
    (jobs.survival_curve, R.SURVIVAL_CURVE_SQL),
    (jobs.daily_organ_scores, R.DAILY_ORGAN_SCORES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_cohort_job_matches_sql(spark, sf001, duck001, job, sql):
    assert_same_rows(job(spark, sf001), duck001, sql)


def test_wide_has_63_columns_in_order(spark, sf0001):
    from icucohort.plans.wide import WIDE_COLUMNS
    df = jobs.cohort_wide(spark, sf0001)
    assert df.columns == WIDE_COLUMNS and len(WIDE_COLUMNS) == 63


def test_earliest_death_one_row_per_visit(spark, sf001):
    df = jobs.cohort_wide_earliest_death(spark, sf001)
    assert df.count() == df.select("person_id", "visit_occurrence_id").distinct().count()
    assert df.count() == jobs.visit_demographics(spark, sf001).count()


def test_wide_aggregates_each_event_table_once(spark, sf0001):
    plan = jobs.cohort_wide(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("AS received_any_vasopressor#") == 1
