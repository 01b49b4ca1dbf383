"""Per-visit lab averages maintained over a stream of measurement files.

Measurement files landing in a folder are read as a stream (oldest first). Each
micro-batch keeps the listed, present, positive lab rows of index visits, drops
measurement ids already seen (streaming de-duplication state, so a row delivered
twice counts once however late it comes), and updates per-visit running sums and
counts of every lab set in the aggregation state. Late rows dated after the stay
still update their visit: no watermark discards them. The full per-visit table is
written once per micro-batch, keyed by batch id, so a replayed batch overwrites its
own output; a restart resumes from the checkpoint.

The averaging expressions are the batch job's, so the final table equals the batch
lab averages over the same rows. The de-duplication state holds one entry per
measurement id; use the RocksDB state store provider for large streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.codesets import CodeSets
from ..operators.joins import join_small
from ..plans import labs
from ..sources.omop import SCHEMAS

KEYS = ["person_id", "visit_occurrence_id"]
STREAM_COLUMNS = ["person_id", "visit_occurrence_id", "pao2_avg", "fio2_avg", "platelets_avg",
                  "bilirubin_avg", "neutrophil_lymphocyte_ratio"]


def lab_average_stream(spark: SparkSession, landing: str, index_keys: DataFrame,
                       codes: CodeSets, max_files_per_trigger: int = 1) -> DataFrame:
    """Streaming per-visit raw averages (unrounded) over measurement files."""
    stream = (spark.readStream.schema(SCHEMAS["measurement"])
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .option("latestFirst", False).option("recursiveFileLookup", True).parquet(landing))
    rows = labs.qualifying_rows(stream, codes).select(
        "measurement_id", *KEYS, "measurement_concept_id", "value_as_number")
    rows = join_small(rows, index_keys.select(*KEYS), KEYS, "left_semi")
    return labs.raw_averages(rows.dropDuplicates(["measurement_id"]), codes)


def run_lab_average_stream(spark: SparkSession, landing: str, index_keys: DataFrame,
                           codes: CodeSets, out_dir: str, checkpoint: str, max_files_per_trigger: int = 1) -> None:
    """Process every file now in ``landing`` and stop (resumable from ``checkpoint``).

    Where a delivery consists of several files, ``max_files_per_trigger`` is their number.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id:012d}")

    query = (lab_average_stream(spark, landing, index_keys, codes, max_files_per_trigger)
             .writeStream.outputMode("complete").foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def latest_lab_averages(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rounded lab averages from the newest complete micro-batch output."""
    batches = spark.read.parquet(out_dir).select("batch").distinct().agg(F.max("batch")).first()[0]
    raw = spark.read.parquet(f"{out_dir}/batch={batches:012d}")
    return labs.finish_averages(raw).select(*STREAM_COLUMNS)
