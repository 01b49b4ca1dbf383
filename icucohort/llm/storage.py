"""Intermediate tables in the shared checkpoint folder, and Python functions over batches of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ..session import run_folder

#: Rows that go to a Python worker at once. Spark's own limit of 10,000 rows takes, for long texts,
#: hundreds of MB in each worker, which keeps them while it is idle.
BATCH_LIMIT, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark drops the shuffle files of each query when it ends."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def in_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` with batches of a few MB, unless the session sets a limit of its own."""
    conf = df.sparkSession.conf
    if conf.get(BATCH_LIMIT, None) is None:
        conf.set(BATCH_LIMIT, BATCH_BYTES)
    return df.mapInArrow(function, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a new shared folder and read it back.

    Cuts the lineage with data that outlives any executor, so later steps neither
    recompute it nor depend on blocks that one machine holds.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
