"""Frame preparation on small rows made up for the tests, with nulls, ties and empty frames."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from icucohort.prep import frame as P
from icucohort.prep import split as S
from icucohort.prep.scale import standard_scale


@pytest.fixture(scope="module")
def rows(spark):
    """40 rows, of which 10 have label 1; the key is a number."""
    return spark.createDataFrame([(i, i // 4, int(i % 4 == 0), float(i)) for i in range(40)],
                                 "id long, person long, died int, x double").cache()


def by_id(df, column):
    return {r["id"]: r[column] for r in df.select("id", column).collect()}


def test_drop_columns_ignores_absent_names_unless_strict(rows):
    assert P.drop_columns(rows, ["x", "none"]).columns == ["id", "person", "died"]
    with pytest.raises(KeyError):
        P.drop_columns(rows, ["x", "none"], strict=True)


def test_column_with_exactly_a_tenth_of_nulls_stays(spark):
    df = spark.createDataFrame([(i, None if i < 1 else 1, None if i < 2 else 1) for i in range(10)],
                               "id int, tenth int, fifth int")
    report = {r["column_name"]: (r["null_fraction"], r["kept"]) for r in P.null_fraction_report(df).collect()}
    assert report == {"id": (0.0, True), "tenth": (0.1, True), "fifth": (0.2, False)}
    kept, dropped = P.drop_sparse_columns(df)
    assert (kept.columns, dropped) == (["id", "tenth"], ["fifth"])
    assert P.drop_sparse_columns(df.limit(0))[1] == []


def test_label_encodings(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None), (4, "Z"), (5, "b")], "id int, t string")
    assert by_id(P.encode_cell(df), "t") == {1: 0, 2: 0, 3: None, 4: 0, 5: 0}
    assert by_id(P.encode_ordinal(df), "t") == {1: 2, 2: 1, 3: None, 4: 0, 5: 2}


def test_bmi_rules(spark):
    df = spark.createDataFrame([(1, 29.9), (2, 30.0), (3, None)], "id int, bmi_avg double")
    assert by_id(P.obese_flag(df), "obese") == {1: 0, 2: 1, 3: None}
    assert set(by_id(P.require_non_null(df, ["bmi_avg"]), "id")) == {1, 2}


def test_top_n_breaks_ties_by_the_later_keys(rows):
    first = P.top_n(rows, [F.col("died").desc(), F.col("id")], 3).collect()
    assert [r["id"] for r in first] == [0, 4, 8]


def test_class_weights(rows):
    weights = {r["died"]: (r["class_count"], r["weight"]) for r in P.class_weights(rows, "died").collect()}
    assert weights == {0: (30, 40 / 60), 1: (10, 2.0)}


def test_stratified_split_and_folds(rows):
    parts = S.stratified_split(rows, "died", ["id"], 0.3)
    sizes = {(r["died"], r["part"]): r["count"] for r in parts.groupBy("died", "part").count().collect()}
    assert sizes == {(0, "test"): 9, (0, "train"): 21, (1, "test"): 3, (1, "train"): 7}
    assert by_id(parts, "part") == by_id(S.stratified_split(rows.repartition(7), "died", ["id"], 0.3), "part")
    folds = S.stratified_folds(rows, "died", ["id"], 5).groupBy("died", "fold").count().collect()
    assert {(r["died"], r["count"]) for r in folds} == {(0, 6), (1, 2)}


def test_group_folds_keep_persons_together(rows):
    folds = S.group_folds(rows, "person", 10).groupBy("fold").agg(
        F.count_distinct("person").alias("persons"), F.count("*").alias("n")).collect()
    assert sorted((r["fold"], r["persons"], r["n"]) for r in folds) == [(f, 1, 4) for f in range(1, 11)]


def test_resampling_evens_out_classes(rows):
    fewer = S.undersample(rows, "died", ["id"])
    assert {r["died"]: r["count"] for r in fewer.groupBy("died").count().collect()} == {0: 10, 1: 10}
    more = S.oversample(rows, "died", ["id"])
    assert {r["died"]: r["count"] for r in more.groupBy("died").count().collect()} == {0: 30, 1: 30}
    assert more.where("copy = 0").count() == 40 and more.select("id", "copy").distinct().count() == 60


def test_scaling_uses_the_fitted_part_and_leaves_constants(rows):
    scaled = by_id(standard_scale(rows.withColumn("one", F.lit(1.0)), ["x", "one"], F.col("id") < 20)
                   .select("id", F.struct("x", "one").alias("both")), "both")
    part = np.arange(20)
    assert all(abs(scaled[i][0] - (i - part.mean()) / part.std()) < 1e-12 and scaled[i][1] == 1.0 for i in range(40))
