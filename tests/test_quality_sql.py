"""Input-check jobs against DuckDB SQL, on the clean and the odd table copies."""

from __future__ import annotations

import os

import pytest

from icucohort import jobs
from icucohort.sql import reference as R
from conftest import duck_views
from oracle import assert_same_rows

CASES = [
    (jobs.omop_table_counts, R.OMOP_TABLE_COUNTS_SQL),
    (jobs.filter_code_set, R.FILTER_CODE_SET_SQL),
    (jobs.qualifying_measurements, R.QUALIFYING_MEASUREMENTS_SQL),
    (jobs.severity_value_counts, R.SEVERITY_VALUE_COUNTS_SQL),
]


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_views(odd_dir), sql)


def test_wide_matches_sql_on_odd_rows(spark, odd_dir):
    assert_same_rows(jobs.cohort_wide(spark, odd_dir), duck_views(odd_dir), R.COHORT_WIDE_SQL)


def test_event_dedup_matches_distinct(spark, odd_dir):
    assert_same_rows(jobs.event_dedup(spark, odd_dir), duck_views(odd_dir), R.MEASUREMENT_DEDUP_SQL)


def test_validation_partitions_input(spark, odd_dir):
    from icucohort.session import run_folder
    out = run_folder(spark, "validation-test")
    summary = {(r["table_name"], r["reason"]): r["row_count"]
               for r in jobs.raw_input_validation(spark, odd_dir, out).collect()}
    con = duck_views(odd_dir)
    for t in ["measurement", "drug_exposure", "person"]:
        total = con.execute(f"SELECT COUNT(*) FROM {t}").fetchone()[0]
        kept = spark.read.parquet(f"{out}/kept/{t}").count()
        quarantined = spark.read.parquet(f"{out}/quarantine/{t}").count()
        assert kept + quarantined == total
        assert quarantined == sum(v for (tt, _), v in summary.items() if tt == t)
    repeats = con.execute("SELECT COUNT(*) - COUNT(DISTINCT measurement_id) FROM measurement").fetchone()[0]
    assert summary[("measurement", "repeated_row")] <= repeats
    assert all(v > 0 for v in summary.values())


def test_extract_roundtrip_is_exact(spark, odd_dir):
    rows = jobs.cohort_extract_roundtrip(spark, odd_dir).collect()
    assert rows and all(r["rows_equal"] for r in rows)
    assert len(rows) == jobs.cohort_wide(spark, odd_dir).count()


def test_extract_reader_drops_index_column(spark, tmp_path):
    from icucohort.sources.extract import read_extract
    from pyspark.sql import types as T
    path = tmp_path / "x.csv"
    path.write_text(",a,b\n0,1,NA\n1,2,2020-01-02\n")
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.DateType())])
    df = read_extract(spark, str(path), schema)
    assert df.columns == ["a", "b"]
    assert [(r.a, r.b is None) for r in df.orderBy("a").collect()] == [(1, True), (2, False)]


def test_extract_reader_fails_on_malformed_rows(spark, tmp_path):
    from icucohort.sources.extract import read_extract
    from pyspark.sql import types as T
    path = tmp_path / "bad.csv"
    path.write_text("a,b\n1,2020-01-02\nnot-a-number,2020-01-03\n")
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.DateType())])
    with pytest.raises(Exception):
        read_extract(spark, str(path), schema).collect()


def test_lab_percentiles_within_rank_error(spark, odd_dir):
    con = duck_views(odd_dir)
    n_by_set = dict(con.execute(R.LAB_VALUE_COUNTS_SQL).fetchall())
    out = jobs.approx_lab_percentiles(spark, odd_dir).collect()
    assert {r["set_name"] for r in out} == set(n_by_set)
    for r in out:
        assert r["n"] == n_by_set[r["set_name"]]
        vals = sorted(
            x[1] for x in con.execute(
                "SELECT DISTINCT m.measurement_id, m.value_as_number FROM measurement m JOIN code_sets s "
                "ON s.concept_id = m.measurement_concept_id WHERE s.set_name = ? "
                "AND m.value_as_number > 0", [r["set_name"]]).fetchall())
        n = len(vals)
        for q, col in [(0.01, "p01"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            lo = sum(1 for v in vals if v < r[col])
            hi = sum(1 for v in vals if v <= r[col])
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
