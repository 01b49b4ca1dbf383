"""Header CSV extracts of a cohort table: write, and read back with a declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NA = "NA"
DATE_FORMAT = "yyyy-MM-dd"
# Names a writer gives an unnamed leading row-index column.
INDEX_COLUMN_NAMES = ("", "_c0", "Unnamed: 0")


def write_extract(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as header CSV: nulls as NA, dates as yyyy-mm-dd.

    Parallel part files; the header repeats in each part, which the reader skips.
    """
    (df.write.mode(mode).option("header", True).option("nullValue", NA)
     .option("emptyValue", "").option("dateFormat", DATE_FORMAT)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").csv(path))


def read_extract(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a header CSV extract with ``schema``; a malformed row fails the read.

    A leading unnamed index column, if the file has one, is read as text and
    dropped, so extracts from writers that add a row index load the same way.
    """
    header = spark.read.option("header", True).option("inferSchema", False).csv(path).columns
    full = schema
    has_index = bool(header) and header[0] in INDEX_COLUMN_NAMES and len(header) == len(schema) + 1
    if has_index:
        full = T.StructType([T.StructField("__index", T.StringType(), True), *schema.fields])
    df = (spark.read.schema(full).option("header", True).option("mode", "FAILFAST")
          .option("nullValue", NA).option("dateFormat", DATE_FORMAT).option("enforceSchema", True)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .csv(path))
    return df.drop("__index") if has_index else df


def write_ordered(df: DataFrame, order: Sequence[str], path: str) -> None:
    """Write ``df`` as Parquet files that, read by name from top to bottom, follow ``order``.

    ``path`` must be new. Rows are sorted in ranges, so no task sees all of them.
    """
    df.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)


def read_positions(spark: SparkSession, path: str) -> DataFrame:
    """The rows of an ordered extract with their ``position`` from 1, counted over its files by name."""
    rows = spark.read.parquet(path).select("*", F.col("_metadata.file_name").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    before = F.sum("__rows").over(Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1))  # one row for each file
    files = rows.groupBy("__file").agg(F.count("*").alias("__rows")).select("__file", F.coalesce(before, F.lit(0)).alias("__before"))
    return (rows.join(F.broadcast(files), "__file")
            .withColumn("position", F.col("__before") + F.col("__row") + 1).drop("__file", "__row", "__before"))
