"""Standard scaling with statistics fitted on one part of the frame only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_standard_scale(df: DataFrame, features: Sequence[str],
                       fit_on: Column | None = None) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation per feature (one aggregate pass;
    the result has two numbers per feature)."""
    part = df.where(fit_on) if fit_on is not None else df
    row = part.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(features)],
                   *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(features)]).first()
    return {c: (row[f"m_{i}"], row[f"s_{i}"]) for i, c in enumerate(features)}


def apply_standard_scale(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """(x - m) / s per feature; x unchanged where s is 0 or undefined."""
    out = []
    for c in df.columns:
        if c in stats:
            m, s = stats[c]
            if s is None or s == 0 or m is None:
                out.append(F.col(c).cast("double").alias(c))
            else:
                out.append(((F.col(c) - F.lit(m)) / F.lit(s)).cast("double").alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def standard_scale(df: DataFrame, features: Sequence[str], fit_on: Column | None = None) -> DataFrame:
    return apply_standard_scale(df, fit_standard_scale(df, features, fit_on))
