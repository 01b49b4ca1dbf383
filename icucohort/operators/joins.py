"""Join helpers with a size-checked broadcast and a shuffle fallback."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a small side that may be broadcast (a few tens of MB of keys and dates).
DEFAULT_BROADCAST_ROWS = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts no further than that)."""
    return df.limit(max_rows + 1).count() <= max_rows


def materialize(df: DataFrame) -> DataFrame:
    """Persist a reused intermediate (memory, spilling to disk).

    Lost blocks are recomputed from lineage, so an executor loss costs time, not
    correctness.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               small_ok: bool | None = None,
               max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only when its size is proven.

    ``small_ok`` may carry a check already made by the caller. Beyond the limit the
    join is left to the planner (sort-merge with adaptive skew splitting).
    """
    ok = fits_broadcast(small, max_rows) if small_ok is None else small_ok
    return big.join(F.broadcast(small) if ok else small, on, how)


def join_on_key(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null equals null (``<=>``), keeping ``left``'s key
    columns. Row keys that contain a nullable part (such as a death date) need this;
    Spark still plans it as a hash or sort-merge equi-join."""
    keys = list(keys)
    renamed = right.select(*[F.col(k).alias(f"__rk_{k}") for k in keys],
                           *[F.col(c) for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__rk_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"__rk_{k}" for k in keys])
