"""Schema-level and row-level operators on a cohort frame.

Schema-computing operators (null-fraction pruning, yes/no detection, ordinal
encoding) run one aggregate over all columns, bring a short, column-sized result to
the driver, and then ``select`` — the data itself never leaves the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType,
                 T.ByteType, T.DecimalType)
WRITER_INDEX_COLUMNS = ("Unnamed: 0", "_c0", "")


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def date_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType))]


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    ex = set(exclude)
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in ex]


def drop_columns(df: DataFrame, names: Iterable[str], strict: bool = False) -> DataFrame:
    """Remove named columns; absent names are ignored unless ``strict``."""
    names = list(names)
    if strict:
        missing = [n for n in names if n not in df.columns]
        if missing:
            raise KeyError(f"columns not present: {missing}")
    return df.drop(*[n for n in names if n in df.columns])


def null_fraction_report(df: DataFrame, max_null_fraction: float = 0.1) -> DataFrame:
    """Null share per column and whether it survives the pruning rule.

    One pass computes every column's null count; the result is a small
    (column-count sized) frame built from that one aggregate row.
    """
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("__n"),
                 *[F.sum(F.col(f"`{c}`").isNull().cast("long")).alias(f"__null_{i}")
                   for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c.replace(chr(39), chr(39) * 2)}', {i + 1}, `__null_{i}`"
                      for i, c in enumerate(cols))
    long = row.selectExpr("__n", f"stack({len(cols)}, {stack}) as (column_name, position, nulls)")
    frac = F.when(F.col("__n") > 0, F.col("nulls") / F.col("__n")).otherwise(F.lit(0.0))
    return long.select("column_name", F.col("position").cast("int").alias("position"),
                       frac.cast("double").alias("null_fraction"),
                       (frac <= F.lit(max_null_fraction)).alias("kept"))


def sparse_columns(df: DataFrame, max_null_fraction: float = 0.1) -> list[str]:
    """Columns whose null share is strictly above the limit."""
    rep = null_fraction_report(df, max_null_fraction).where(~F.col("kept"))
    return [r["column_name"] for r in rep.select("column_name").collect()]


def drop_sparse_columns(df: DataFrame, max_null_fraction: float = 0.1,
                        protect: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """``df`` without columns whose null share exceeds the limit, and their names."""
    dropped = [c for c in sparse_columns(df, max_null_fraction) if c not in set(protect)]
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in set(dropped)]), dropped


def encode_cell(df: DataFrame) -> DataFrame:
    """Every non-null text cell becomes 0 (a fresh one-value encoder per cell)."""
    strings = set(string_columns(df))
    return df.select(*[F.when(F.col(c).isNotNull(), F.lit(0)).cast("int").alias(c)
                       if c in strings else F.col(c) for c in df.columns])


def encode_ordinal(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each text column becomes the 0-based rank of its value among the column's
    distinct non-null values in binary (code-point) order; null stays null.

    The distinct-value dictionaries are computed by one exploded aggregate and
    joined back per column (a dictionary is bounded by the column's cardinality).
    """
    cols = list(columns) if columns is not None else string_columns(df)
    if not cols:
        return df
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("col"), F.col(c).alias("val"))
                                for c in cols]))
    dist = (df.select(pairs.alias("p")).select("p.col", "p.val").where(F.col("val").isNotNull())
            .distinct())
    ranked = dist.select("col", "val", (F.dense_rank().over(
        Window.partitionBy("col").orderBy(F.col("val").cast("binary"))) - 1).cast("int").alias("code"))
    out = df
    for c in cols:
        d = ranked.where(F.col("col") == c).select(F.col("val").alias(f"__v_{c}"),
                                                   F.col("code").alias(f"__code_{c}"))
        out = out.join(d, out[c] == d[f"__v_{c}"], "left")
    return out.select(*[F.col(f"__code_{c}").alias(c) if c in cols else F.col(c)
                        for c in df.columns])


def yes_no_columns(df: DataFrame, yes: str = "Yes", no: str = "No") -> list[str]:
    """Text columns whose non-null values are all ``yes`` or ``no``."""
    cols = string_columns(df)
    if not cols:
        return []
    row = df.agg(*[F.max(F.when(F.col(c).isNotNull() & ~F.col(c).isin(yes, no), 1)
                         .otherwise(0)).alias(c) for c in cols]).first()
    return [c for c in cols if row[c] == 0]


def yes_no_map(df: DataFrame, yes: str = "Yes", no: str = "No") -> DataFrame:
    """Map columns holding only ``yes``/``no`` to 1/0 (exact case); others unchanged."""
    cols = set(yes_no_columns(df, yes, no))
    return df.select(*[F.when(F.col(c) == yes, 1).when(F.col(c) == no, 0).cast("int").alias(c)
                       if c in cols else F.col(c) for c in df.columns])


def require_non_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose listed columns are all present."""
    return df.dropna(subset=list(columns))


def threshold_flag(col: str, threshold: float, name: str):
    """1 if ``col >= threshold``, 0 if below, null if null."""
    return F.when(F.col(col) >= threshold, 1).when(F.col(col) < threshold, 0).cast("int").alias(name)


# Body-mass-index threshold of obesity.
OBESITY_BMI = 30


def obese_flag(df: DataFrame, bmi: str = "bmi_avg", name: str = "obese") -> DataFrame:
    return df.select("*", threshold_flag(bmi, OBESITY_BMI, name))


def top_n(df: DataFrame, order: Sequence, n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` (a top-k: each task keeps only ``n``)."""
    return df.orderBy(*order).limit(n)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each value of ``column``."""
    return df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("count"))


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Balanced weight per class: n / (classes * class count), here two classes."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("class_count"))
    total = F.sum("class_count").over(Window.partitionBy())
    return counts.select(label, "class_count",
                         (total / (F.lit(2) * F.col("class_count"))).cast("double").alias("weight"))


def with_class_weight(df: DataFrame, label: str, weight_col: str = "weight") -> DataFrame:
    """``df`` plus its balanced class weight (broadcast: one row per class)."""
    w = class_weights(df, label).select(label, F.col("weight").alias(weight_col))
    return df.join(F.broadcast(w), label, "left")


def shared_columns(left: DataFrame, right: DataFrame,
                   exclude: Iterable[str] = WRITER_INDEX_COLUMNS) -> list[str]:
    """Columns of ``left`` also in ``right``, in ``left``'s order."""
    ex = set(exclude)
    rset = set(right.columns)
    return [c for c in left.columns if c in rset and c not in ex]


def union_shared(frames: dict[str, DataFrame], tag: str = "cohort",
                 exclude: Iterable[str] = WRITER_INDEX_COLUMNS) -> DataFrame:
    """Stack frames on the columns shared by all, in the first frame's order."""
    names = list(frames)
    cols = list(frames[names[0]].columns)
    for n in names[1:]:
        cols = shared_columns(frames[names[0]].select(*cols), frames[n], exclude)
    cols = [c for c in cols if c not in set(exclude)]
    out = None
    for n in names:
        part = frames[n].select(F.lit(n).alias(tag), *cols)
        out = part if out is None else out.unionByName(part)
    return out
