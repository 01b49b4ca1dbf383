"""Seeded, key-determined splits, folds and class re-sampling.

Every assignment is a function of the row key, the seed and the data set — never of
row order or partitioning. Ranks come from the distributed row-index operator, so
no class or group is gathered into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ordered import row_index


def _hash(seed: int, key: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in key])


def _key_order(key: Sequence[str]) -> list[Column]:
    return [F.col(k).asc_nulls_first() for k in key]


def _class_sizes(df: DataFrame, label: str) -> DataFrame:
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("__n"))


def seeded_rank(df: DataFrame, key: Sequence[str], seed: int, by: Sequence[str] = (),
                name: str = "__rank") -> DataFrame:
    """1-based rank of rows within ``by`` in a seeded pseudo-random order of keys."""
    h = df.withColumn("__h", _hash(seed, key))
    return row_index(h, [F.col("__h"), *_key_order(key)], group_cols=by, name=name).drop("__h")


def stratified_split(df: DataFrame, label: str, key: Sequence[str], test_fraction: float = 0.3,
                     seed: int = 42, name: str = "part") -> DataFrame:
    """'train'/'test' per row; each class sends round(fraction * n) rows to test."""
    ranked = seeded_rank(df, key, seed, by=[label])
    j = ranked.join(F.broadcast(_class_sizes(df, label)), label, "left")
    test = F.col("__rank") <= F.round(F.col("__n") * test_fraction)
    return j.select(*df.columns, F.when(test, "test").otherwise("train").alias(name))


def stratified_folds(df: DataFrame, label: str, key: Sequence[str], k: int = 5,
                     seed: int = 42, name: str = "fold") -> DataFrame:
    """Fold 0..k-1 per row; within each class fold sizes differ by at most one."""
    ranked = seeded_rank(df, key, seed, by=[label])
    return ranked.select(*df.columns, ((F.col("__rank") - 1) % k).cast("int").alias(name))


def contiguous_folds(df: DataFrame, key: Sequence[str], k: int = 10,
                     name: str = "fold") -> DataFrame:
    """Equal-width folds over the key order: fold = max(1, ceil((i-1) k / (n-1)))."""
    idx = row_index(df, _key_order(key), name="__i")
    n = df.count()
    if n <= 1:
        return idx.select(*df.columns, F.lit(1).alias(name))
    fold = F.greatest(F.lit(1), F.ceil((F.col("__i") - 1) * k / F.lit(n - 1)))
    return idx.select(*df.columns, fold.cast("int").alias(name))


def group_folds(df: DataFrame, group: str, k: int = 10, seed: int = 42,
                name: str = "fold") -> DataFrame:
    """Fold 1..k per row with all rows of a group (e.g. a person) in one fold.

    Distinct groups are ranked in a seeded order and dealt round-robin, so every
    fold is non-empty once there are at least ``k`` groups.
    """
    groups = df.select(group).distinct()
    ranked = seeded_rank(groups, [group], seed)
    folds = ranked.select(group, ((F.col("__rank") - 1) % k + 1).cast("int").alias(name))
    return df.join(folds, group, "left").select(*df.columns, name)


def undersample(df: DataFrame, label: str, key: Sequence[str], seed: int = 42) -> DataFrame:
    """All rows of the smaller class and as many seeded rows of each larger class."""
    sizes = [int(r["__n"]) for r in _class_sizes(df, label).collect()]
    if not sizes:
        return df
    ranked = seeded_rank(df, key, seed, by=[label])
    return ranked.where(F.col("__rank") <= F.lit(min(sizes))).select(*df.columns)


def oversample(df: DataFrame, label: str, key: Sequence[str], seed: int = 42,
               name: str = "copy") -> DataFrame:
    """All rows (copy 0) plus seeded draws with replacement from each smaller class
    until every class has the largest count; draws of one row are numbered 1, 2, ...

    Draws are generated as a distributed range, one per missing row, and matched to
    the class rows by a seeded index, so their volume never passes through the driver.
    """
    spark = df.sparkSession
    sizes = [(r[label], int(r["__n"])) for r in _class_sizes(df, label).collect()]
    if not sizes:
        return df.select(*df.columns, F.lit(0).alias(name))
    largest = max(n for _, n in sizes)
    ranked = seeded_rank(df, key, seed, by=[label])
    out = ranked.select(*df.columns, F.lit(0).alias(name))
    for value, n in sizes:
        missing = largest - n
        if missing <= 0:
            continue
        draws = spark.range(missing).select(
            F.col("id").alias("__draw"),
            (F.pmod(F.xxhash64(F.lit(seed), F.lit(str(value)), F.col("id")), F.lit(n)) + 1)
            .alias("__rank"))
        rows = ranked.where(F.col(label) == F.lit(value))
        copies = rows.join(draws, "__rank", "inner")
        numbered = copies.select(*df.columns, "__draw", "__rank")
        w = Window.partitionBy("__rank").orderBy("__draw")
        out = out.unionByName(numbered.select(*df.columns, F.row_number().over(w).alias(name)))
    return out
