"""Token sequences in training order, in binary shards of fixed stride.

Documents are encoded and packed into sequences of equal length. A keyed Feistel network
permutes the sequence numbers: it permutes a power of four that holds them all, and a number
that falls outside is sent through again until it lands inside (cycle walking). The result
is each sequence's slot in the training order, without a sort by random keys or a table of
the order. Shard files hold consecutive slots. As all records have one length, a reader finds
any slot by arithmetic, reads on from there, and can resume at any slot.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from .bpe import ENCODED_ROWS, encoder, vocabulary
from .shingles import mixed
from .storage import brief_shuffles, in_batches, stored

ROUNDS = 6
#: Tokens of a sequence and sequences of a shard (about 8 MB).
SEQUENCE_TOKENS, SHARD_SEQUENCES = 1024, 4096
#: Sequences that a Python worker hands back at once when it reads a shard (about 1 MB).
READ_TOGETHER = 512
#: Shards are written in so many turns, so that only a part of all sequences lies in shuffle files at once.
TURNS = 4
#: Ends each document, and fills the last sequence of each input part.
END_OF_TEXT = "<|endoftext|>"


def permuted(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """Send each of 0 .. count - 1 to a number of its own in the same range."""
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = mixed(np.arange(1, ROUNDS + 1, dtype=np.uint64) + mixed(np.array([key % 2**64], np.uint64)))
    out = numbers.astype(np.uint64)
    outside = np.ones(len(out), bool)
    while outside.any():
        left, right = out[outside] >> half, out[outside] & mask
        for k in keys:
            left, right = right, left ^ (mixed(right + k) & mask)
        out[outside] = left << half | right
        outside = out >= count
    return out.astype(np.int64)


def packed_sequences(docs: DataFrame, tokenizer_path: str, length: int) -> DataFrame:
    """Sequences of ``length`` tokens (little-endian, 16 bits each), numbered in each input part."""
    spec = vocabulary(docs.sparkSession, tokenizer_path)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(spec.value)
        if len(bpe.strings) > 2**16:
            raise ValueError("sequences hold 16-bit ids; this vocabulary has more than 65,536")
        end, part, done = bpe.special[END_OF_TEXT], TaskContext.get().partitionId(), 0
        rest = np.zeros(0, "<u2")

        def rows(tokens: np.ndarray) -> pa.RecordBatch:
            n = len(tokens) // length
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part] * n, pa.int32()), "number": pa.array(range(done, done + n), pa.int64()),
                "tokens": pa.array([t.tobytes() for t in tokens.reshape(n, length)], pa.binary())})

        for batch in batches:
            for start in range(0, batch.num_rows, ENCODED_ROWS):
                texts = [t for t in batch.column(0).slice(start, ENCODED_ROWS).to_pylist() if t]
                coded = b"".join(ids + end for ids in bpe.encode_all(texts))
                tokens = np.concatenate([rest, np.frombuffer(coded, "<u4").astype("<u2")])
                whole = len(tokens) // length * length
                yield rows(tokens[:whole])
                done, rest = done + whole // length, tokens[whole:]
        if len(rest):
            fill = np.full(length - len(rest), int.from_bytes(end, "little"), "<u2")
            yield rows(np.concatenate([rest, fill]))
        # The worker stays for later tasks; what Arrow keeps for reuse would stay with it.
        pa.default_memory_pool().release_unused()

    return in_batches(docs.select("text"), packed, "part int, number long, tokens binary")


@dataclass
class TokenShards:
    """Shard files ``shard=N/part-*`` in a folder; a record is a sequence and a line break."""

    folder: str
    sequences: int
    length: int
    per_shard: int

    @property
    def stride(self) -> int:
        return 2 * self.length + 1

    def read(self, spark: SparkSession, first: int = 0, last: int | None = None) -> DataFrame:
        """Sequences of the slots ``first`` to ``last`` (not included), from their shards only."""
        last = self.sequences if last is None else min(last, self.sequences)
        stride, per_shard = self.stride, self.per_shard

        def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                    data = content.as_buffer()
                    wanted = range(max(first, shard * per_shard), min(last, shard * per_shard + data.size // stride))
                    for slots in batched(wanted, READ_TOGETHER):
                        at = [(s - shard * per_shard) * stride for s in slots]
                        yield pa.RecordBatch.from_pydict({
                            "slot": pa.array(slots, pa.int64()), "shard": pa.array([shard] * len(at), pa.int32()),
                            "byte_offset": pa.array(at, pa.int64()),
                            "tokens": pa.array([data[a:a + stride - 1].to_pybytes() for a in at], pa.binary())})

        schema = "slot long, shard int, byte_offset long, tokens binary"
        if first >= last:
            return spark.createDataFrame([], schema)
        files = spark.read.format("binaryFile").load(self.folder)
        files = files.where(F.col("shard").between(first // per_shard, (last - 1) // per_shard))
        return files.select(F.col("shard").cast("int"), "content").mapInArrow(records, schema)


def write_token_shards(docs: DataFrame, tokenizer_path: str, key: int = 0, length: int = SEQUENCE_TOKENS,
                       per_shard: int = SHARD_SEQUENCES) -> TokenShards:
    """Encode all whole texts and write their sequences in the order that ``key`` gives.

    Only ``text`` is read. Null and empty texts add nothing; repeated rows are repeated in the
    output; without texts there are no files.
    """
    spark = docs.sparkSession
    sequences = stored(packed_sequences(docs, tokenizer_path, length), "sequences")
    sizes = sequences.groupBy("part").agg(F.count("*").alias("n")).orderBy("part").collect()
    ends = np.cumsum([r["n"] for r in sizes]).tolist()
    count, folder = (ends[-1] if ends else 0), run_folder(spark, "token-shards")
    if count:
        begins = spark.createDataFrame([(r["part"], e - r["n"]) for r, e in zip(sizes, ends)], "part int, begin long")

        @F.pandas_udf("long")
        def slot(number: pd.Series) -> pd.Series:
            return pd.Series(permuted(number.to_numpy(), count, key))

        placed = sequences.join(F.broadcast(begins), "part").select(slot(F.col("begin") + F.col("number")).alias("slot"), "tokens")
        placed = placed.withColumn("shard", F.floor(F.col("slot") / per_shard).cast("int"))
        shards = -(-count // per_shard)
        each = -(-shards // TURNS)
        with brief_shuffles(spark):
            for first in range(0, shards, each):
                some = placed.where(F.col("shard").between(first, first + each - 1))
                (some.repartitionByRange(min(each, shards - first), "shard").sortWithinPartitions("shard", "slot")
                 .select(F.col("tokens").cast("string").alias("value"), "shard")
                 .write.mode("append").partitionBy("shard").text(folder))
    return TokenShards(folder, count, length, per_shard)
