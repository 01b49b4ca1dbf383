"""First reports of a cohort study, against pandas over the same tables."""

import numpy as np
import pandas as pd
import pytest

from icucohort import jobs
from icucohort.plans.comparison import compare_cohorts

KEYS = ["person_id", "visit_occurrence_id"]


@pytest.fixture(scope="module")
def tables(sf001):
    return lambda name: pd.read_parquet(f"{sf001}/{name}.parquet")


def test_attrition(spark, sf001, tables):
    rows = jobs.cohort_attrition(spark, sf001).orderBy("step").collect()
    codes = tables("code_sets").query("set_name == 'qualifying_condition'").concept_id
    conditions = tables("condition_occurrence")
    demo, labs = jobs.visit_demographics(spark, sf001).toPandas(), jobs.lab_averages(spark, sf001).toPandas()
    bmi = demo.merge(labs[labs.bmi_avg.notna()], on=KEYS)
    assert [r["persons"] for r in rows] == [
        conditions[conditions.condition_concept_id.isin(codes)].person_id.nunique(), jobs.cohort_persons(spark, sf001).count(),
        jobs.index_visits(spark, sf001).select("person_id").distinct().count(), demo.person_id.nunique(), bmi.person_id.nunique()]
    assert [r["visits"] for r in rows] == [None, None, jobs.index_visits(spark, sf001).count(), len(demo), len(bmi)]
    assert [r["persons_lost"] for r in rows[1:]] == [a["persons"] - b["persons"] for a, b in zip(rows, rows[1:])]


def test_measurement_coverage(spark, sf001, tables):
    got = {r["measurement_concept_id"]: r for r in jobs.measurement_coverage(spark, sf001).collect()}
    base = jobs.visit_demographics(spark, sf001).toPandas()[KEYS]
    rows = tables("measurement").drop_duplicates("measurement_id").merge(base, on=KEYS)
    sets = tables("code_sets")
    listed = set(sets[sets.set_name.str.startswith("lab_")].concept_id)
    assert set(got) == listed | set(rows.measurement_concept_id)
    for code, r in got.items():
        own = rows[rows.measurement_concept_id == code]
        good = own[own.value_as_number > 0]
        visits = len(good[KEYS].drop_duplicates())
        assert tuple(r)[1:6] == (code in listed, len(own), len(good), good.person_id.nunique(), visits)
        assert r["visit_share"] == pytest.approx(visits / len(base))


def test_baseline_table(spark, sf001):
    frame = jobs.cohort_wide_earliest_death(spark, sf001).toPandas()
    got = jobs.cohort_baseline_table(spark, sf001).toPandas()
    assert not got.duplicated(["outcome", "variable", "level"]).any()
    for outcome, part in (("all", frame), ("died", frame[frame.died == 1]), ("alive", frame[frame.died == 0])):
        own = got[got.outcome == outcome].set_index("variable")
        for name in ("age_at_admission", "bmi_avg", "pao2_fio2_ratio"):
            x, r = part[name].astype(float), own.loc[name]
            assert (r.known, r.missing) == (x.notna().sum(), x.isna().sum())
            assert np.allclose([r["mean"], r.sd, r["median"]], [x.mean(), x.std(), x.median()])
        for name in ("gender", "received_heparin"):
            text = part[name].dropna().map(lambda v: v if isinstance(v, str) else str(int(v)))
            r = own.loc[[name]]
            assert dict(zip(r.level, r.level_count)) == {lv: (text == lv).sum() for lv in r.level}
            assert r.level_count.sum() == len(text) == r.known.iloc[0]


def test_ordered_extract(spark, sf001):
    rows = jobs.cohort_ordered_extract(spark, sf001).orderBy("position").collect()
    keys = [tuple(r)[1:3] for r in rows]
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1)) and keys == sorted(keys)
    assert len(rows) == jobs.cohort_wide(spark, sf001).count()


def test_cohort_comparison(spark, sf001, tables):
    own = jobs.cohort_wide_earliest_death(spark, sf001).toPandas()
    other = tables("external_cohort").drop_duplicates("visit_occurrence_id")
    got = jobs.cohort_comparison(spark, sf001).toPandas().set_index("variable")
    for side, frame in (("a", own), ("b", other)):
        for name in ("died", "bmi_avg", "sofa_total_score"):
            x = frame[name].astype(float)
            assert np.allclose(got.loc[name, [f"known_{side}", f"mean_{side}", f"sd_{side}"]].astype(float), [x.count(), x.mean(), x.std()])
        for code in set(own.race_concept_id) | set(other.race_concept_id):
            x = (frame.race_concept_id == code).astype(float)
            assert np.allclose(got.loc[f"race_concept_id_{code}", [f"mean_{side}", f"sd_{side}"]].astype(float), [x.mean(), x.std()])
    assert not {*KEYS, "race_concept_id", "stay_hours"} & set(got.index)
    pooled = np.sqrt((got.sd_a ** 2 + got.sd_b ** 2) / 2)
    assert np.allclose(got.std_difference.fillna(0), ((got.mean_b - got.mean_a) / pooled.where(pooled > 0)).fillna(0))


def test_cohort_comparison_of_unknown_values(spark):
    """Rows made up for this test."""
    kind = "visit_occurrence_id long, x double, gender_concept_id long"
    a = spark.createDataFrame([(1, 1.0, 7), (2, float("nan"), None), (3, 3.0, 7)], kind)
    b = spark.createDataFrame([(4, None, 8)], kind)
    got = {r["variable"]: tuple(r)[1:] for r in compare_cohorts(a, b, ["visit_occurrence_id"]).collect()}
    assert got["x"] == (2, 0, 2.0, None, pytest.approx(2 ** 0.5), None, None)
    assert got["gender_concept_id_7"] == (2, 1, 1.0, 0.0, 0.0, None, None)
    assert set(got) == {"x", "gender_concept_id_7", "gender_concept_id_8"}
