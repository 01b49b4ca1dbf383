"""Apply a late delivery of event rows to a stored wide cohort table.

Every value of a wide row depends only on its own person's events, so a delivery
changes only the rows of persons who appear in it. The merge rebuilds the wide
rows of those persons from the old tables plus the delivery (both restricted to the
affected persons), and keeps every other stored row as it is.

Each merge writes a new table version ``<table>/v=<n>``; a version counts only once
its commit marker exists, so a run stopped half-way leaves the last committed
version in place and a rerun of the same delivery rebuilds the same rows. A
delivery re-applied on top of its own result changes nothing (repeated rows are
de-duplicated by the cohort steps).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import fits_broadcast
from .wide import CohortBuild

MARKER = "_COMMITTED"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def _touch(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(conf).create(p, True).close()


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Committed version numbers of a stored table, ascending."""
    if not _exists(spark, table):
        return []
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(table)
    names = [st.getPath().getName() for st in root.getFileSystem(conf).listStatus(root)]
    versions = sorted(int(n[2:]) for n in names if n.startswith("v=") and n[2:].isdigit())
    return [v for v in versions if _exists(spark, f"{table}/v={v}/{MARKER}")]


def latest(spark: SparkSession, table: str) -> DataFrame:
    versions = committed_versions(spark, table)
    if not versions:
        raise FileNotFoundError(f"no committed version under {table}")
    return spark.read.parquet(f"{table}/v={versions[-1]}")


def write_version(df: DataFrame, table: str, version: int) -> None:
    """Write ``df`` as version ``version`` and commit it (overwrites an uncommitted
    attempt of the same version)."""
    path = f"{table}/v={version}"
    df.write.mode("overwrite").parquet(path)
    _touch(df.sparkSession, f"{path}/{MARKER}")


def affected_persons(delivery: dict[str, DataFrame]) -> DataFrame:
    ids = None
    for df in delivery.values():
        if "person_id" in df.columns:
            part = df.select("person_id").where(F.col("person_id").isNotNull())
            ids = part if ids is None else ids.unionByName(part)
    return ids.distinct()


def merge_delivery(tables: dict[str, DataFrame], delivery: dict[str, DataFrame],
                   stored: DataFrame, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """The stored wide table with the rows of delivered persons rebuilt."""
    persons = affected_persons(delivery).checkpoint(eager=True)
    small = fits_broadcast(persons, max_broadcast_rows)
    pick = F.broadcast(persons) if small else persons
    merged = {}
    for name, df in tables.items():
        if name in delivery:
            df = df.unionByName(delivery[name])
        if "person_id" in df.columns:
            df = df.join(pick, "person_id", "left_semi")
        merged[name] = df
    rebuilt = CohortBuild(merged, max_broadcast_rows).wide()
    kept = stored.join(pick, "person_id", "left_anti")
    return kept.unionByName(rebuilt)


def apply_delivery(spark: SparkSession, table: str, tables: dict[str, DataFrame],
                   delivery: dict[str, DataFrame], version: int) -> DataFrame:
    """Merge ``delivery`` into the committed version before ``version`` and commit the
    result as ``version``; if ``version`` is already committed, return it unchanged
    (so a rerun after a stop resumes instead of re-applying)."""
    if _exists(spark, f"{table}/v={version}/{MARKER}"):
        return spark.read.parquet(f"{table}/v={version}")
    prior = [v for v in committed_versions(spark, table) if v < version]
    stored = spark.read.parquet(f"{table}/v={prior[-1]}")
    write_version(merge_delivery(tables, delivery, stored), table, version)
    return spark.read.parquet(f"{table}/v={version}")
