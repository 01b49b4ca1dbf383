"""Corpus preparation from raw documents to token ids, in four stages.

Each stage takes the documents that the one before has kept; its result is written as
Parquet and read again. Run it with ``run(spark, folder)``, where ``folder`` holds the
tables ``documents`` and ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icucohort.llm.bpe import encode_documents
from icucohort.llm.jobs import TOXIC_SCORE, held_out, tokenizer_file
from icucohort.llm.mixing import with_copies
from icucohort.llm.neardup import marked, near_duplicates
from icucohort.llm.storage import stored
from icucohort.llm.toxicity import learn, score_documents


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose toxicity score reaches the limit."""
    lexicon = learn(docs, spark.read.parquet(f"{folder}/labels.parquet"), ~held_out("doc_id"))
    return score_documents(docs, lexicon).where(F.col("score") < TOXIC_SCORE).drop("score")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    An id that occurs several times keeps one row. Documents without an id belong to no group
    and stay. Only documents that may have to go are shuffled.
    """
    groups = near_duplicates(docs).groupBy("doc_id").agg(F.min("kept").alias("kept"), F.count("*").alias("rows"))
    suspects = stored(groups.where("not kept or rows > 1"), "suspects")
    seen = marked(docs, suspects)
    doubtful = seen.where("likely").drop("likely").dropDuplicates(["doc_id"])
    return (seen.where("not likely").drop("likely")
            .unionByName(doubtful.join(suspects.where("not kept"), "doc_id", "left_anti")))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    return with_copies(docs).select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("doc.*")


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, packed as little-endian unsigned 32-bit integers."""
    coded = encode_documents(docs, tokenizer_file(), decode=True)
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
                        F.sha2(F.encode("decoded_text", "UTF-8"), 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("source_mix", mixed_sources),
    ("token_ids", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the last one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
