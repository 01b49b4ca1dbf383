"""Jobs over a folder of Parquet tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .bpe import encode_documents
from .mixing import mix
from .neardup import near_duplicates
from .personal_data import find_personal_data
from .resharding import placed, reshard, stored_in_shards
from .token_counts import section_tokens
from .token_shards import write_token_shards
from .topk import top_k
from .toxicity import learn, score_documents

#: Documents with this score or more count as toxic.
TOXIC_SCORE = 0.3


def held_out(doc_id: str) -> Column:
    """Whether a document belongs to the quarter that is kept for measuring scores."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; returns token counts and digests of both sides."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    coded = encode_documents(docs, tokenizer_file(), decode=True)
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2(F.encode("decoded_text", "UTF-8"), 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; a quarter of the labels is held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    lexicon = learn(docs, labels, ~held_out("doc_id"))
    return (score_documents(docs.select("doc_id", "text"), lexicon)
            .select("doc_id", held_out("doc_id").alias("held_out"), "score",
                    (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to one and a half times their words, sources weighing 3, 1, 2 in turn."""
    mixed = mix(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def equal_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Store all documents in six shards, then grow to eight shards of near equal size."""
    layout = reshard(spark, stored_in_shards(spark.read.parquet(f"{folder}/documents.parquet"), 6), 8)
    return placed(spark, layout).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                        F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products of every hundredth embedding with all others, on a grid of 1/1024."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    sound = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    grid = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")))
    vectors = rows.where(sound).select("vec_id", grid.alias("vector"))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards in training order, and list what the files hold."""
    shards = write_token_shards(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file())
    return shards.read(spark).select("slot", "shard", "byte_offset", F.sha2("tokens", 256).alias("tokens_sha256"))


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, as the whole document's encoding has them."""
    return section_tokens(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file())


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the sure kinds, and where all spans lie."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    sure = ("email", "ip", "card", "phone")
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in sure]
    return found.select("doc_id", *counts,
                        F.sha2(told(F.filter("spans", lambda s: s["kind"].isin(*sure))), 256).alias("base_sha256"),
                        told(F.col("spans")).alias("spans"))
