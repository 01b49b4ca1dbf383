"""Extract round trips, table counts and typed predictions on small made-up rows."""
from pyspark.sql import types as T

from icucohort.operators.codesets import MAX_CODE_ROWS, CodeSets
from icucohort.plans.quality import table_counts
from icucohort.session import run_folder
from icucohort.sources.extract import read_extract, write_extract


def test_extract_keeps_blanks_around_values(spark):
    rows = spark.createDataFrame([(1, " SITE-2"), (2, "SITE-3 "), (3, "a, b"), (4, None)], "id int, site string")
    path = run_folder(spark, "extract-test")
    write_extract(rows, path)
    assert sorted(read_extract(spark, path, rows.schema).collect()) == sorted(rows.collect())


def test_empty_table_is_counted(spark):
    full = spark.createDataFrame([(1, None), (1, None), (2, 5)], "person_id long, visit_occurrence_id long")
    names = spark.createDataFrame([("x",)], "name string")
    got = table_counts({"full": full, "none": full.limit(0), "names": names}).collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == [
        ("full", 3, 2, 2, 2), ("names", 1, 1, None, None), ("none", 0, 0, 0, 0)]


def test_large_foreign_code_sets_are_not_read(spark):
    others = spark.range(MAX_CODE_ROWS + 5).selectExpr("'vocabulary' AS set_name", "id AS concept_id")
    own = spark.createDataFrame([("lab_bmi", 7), ("crrt", 8), ("crrt", None)], "set_name string, concept_id long")
    assert CodeSets.from_table(others.unionByName(own)).sets == {"lab_bmi": (7,), "crrt": (8,)}
