"""Rows on their way to Python workers, and shuffle files."""

import pyarrow as pa
from pyspark.sql import functions as F

from icucohort.llm.storage import brief_shuffles, in_batches
from icucohort.llm.toxicity import Lexicon, score_documents


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": pa.array([batch.num_rows], pa.int64())})

    docs = spark.range(0, 24, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 10**6).alias("text"))
    got = [r["rows"] for r in in_batches(docs, sizes, "rows long").collect()]
    assert sum(got) == 24 and max(got) <= 6
    assert score_documents(docs, Lexicon([], [])).count() == 24


def test_shuffle_files_are_kept_again_afterwards(spark):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    with brief_shuffles(spark):
        assert spark.conf.get(name) == "true"
    assert spark.conf.get(name) == before
