"""Order-dependent computations without a single-task window.

A ``Window.orderBy`` without ``partitionBy`` (or partitioned by one large group)
moves every row of the group into one task. These operators instead:

1. range-partition the rows on (group, order) so that each partition holds a
   contiguous slice of every group's order;
2. compute running values inside each slice (a window per slice, spillable);
3. add the totals of all earlier slices of the same group, taken from a small
   per-slice totals table (rows <= slices + groups, so it is broadcast).

The range-partitioned, slice-tagged rows are checkpointed to the shared checkpoint
folder so that slice ids stay fixed across the two branches that read them and
across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

SLICE = "__slice"


def _slices(df: DataFrame, num_slices: int | None) -> int:
    if num_slices:
        return num_slices
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def _sliced(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
            num_slices: int | None) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    n = _slices(df, num_slices)
    ranged = (df.repartitionByRange(n, *[F.col(g) for g in group_cols], *order)
              .withColumn(SLICE, F.spark_partition_id()))
    return ranged.checkpoint(eager=True)


def running_sums(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                 value_cols: Sequence[str], prefix: str = "cum_",
                 num_slices: int | None = None) -> DataFrame:
    """Inclusive running sums of ``value_cols`` along ``order`` within each group.

    ``order`` must be a total order inside a group (ties get an arbitrary but fixed
    order); aggregate to distinct order values first when ties must share a value.
    """
    g = list(group_cols)
    sliced = _sliced(df, g, order, num_slices)
    w = (Window.partitionBy(SLICE, *g).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = sliced.select("*", *[F.sum(v).over(w).alias(f"__loc_{v}") for v in value_cols])
    totals = sliced.groupBy(SLICE, *g).agg(*[F.sum(v).alias(f"__tot_{v}") for v in value_cols])
    before = (Window.partitionBy(*g).orderBy(SLICE)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(SLICE, *g, *[F.coalesce(F.sum(f"__tot_{v}").over(before), F.lit(0))
                                         .alias(f"__off_{v}") for v in value_cols])
    joined = local.join(F.broadcast(offsets), [SLICE, *g], "left")
    out_cols = [c for c in df.columns]
    return joined.select(*out_cols, *[(F.col(f"__off_{v}") + F.col(f"__loc_{v}")).alias(f"{prefix}{v}")
                                      for v in value_cols])


def row_index(df: DataFrame, order: Sequence[Column], group_cols: Sequence[str] = (),
              name: str = "row_index", num_slices: int | None = None) -> DataFrame:
    """1-based position of each row in ``order`` (within ``group_cols``)."""
    one = df.withColumn("__one", F.lit(1).cast("long"))
    out = running_sums(one, group_cols, order, ["__one"], prefix="__cum", num_slices=num_slices)
    return out.withColumnRenamed("__cum__one", name).drop("__one")


def value_at_ranks(hist: DataFrame, group_cols: Sequence[str], value: str, count: str,
                   ranks: dict[str, Column], num_slices: int | None = None) -> DataFrame:
    """Exact order statistics from a (group, value, count) histogram.

    ``ranks`` maps an output name to a column expression of the group size ``n``
    (e.g. ``{"lo": F.floor((F.col("n") + 1) / 2)}``); the output holds, per group,
    the value whose cumulative count first reaches that rank. Work is distributed:
    the histogram is range-partitioned, never gathered into one task.
    """
    g = list(group_cols)
    whole = not g
    if whole:
        hist, g = hist.withColumn("__all", F.lit(0)), ["__all"]
    cum = running_sums(hist, g, [F.col(value).asc()], [count], prefix="__cum_",
                       num_slices=num_slices)
    sizes = hist.groupBy(*g).agg(F.sum(count).alias("n"))
    j = cum.join(sizes, g, "inner")
    c, prev = F.col(f"__cum_{count}"), F.col(f"__cum_{count}") - F.col(count)
    aggs = [F.max(F.when((prev < k) & (c >= k), F.col(value))).alias(name)
            for name, k in ranks.items()]
    out = j.groupBy(*g).agg(F.first("n").alias("n"), *aggs)
    return out.drop("__all") if whole else out


def exact_median(df: DataFrame, group_cols: Sequence[str], value: str,
                 num_slices: int | None = None) -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count)."""
    g = list(group_cols)
    hist = (df.where(F.col(value).isNotNull()).groupBy(*g, value)
            .agg(F.count(F.lit(1)).alias("__cnt")))
    n = F.col("n")
    out = value_at_ranks(hist, g, value, "__cnt",
                         {"__lo": F.floor((n + 1) / 2), "__hi": F.floor(n / 2) + 1},
                         num_slices=num_slices)
    return out.select(*g, "n", ((F.col("__lo") + F.col("__hi")) / 2).cast("double").alias("median"))
