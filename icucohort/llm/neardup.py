"""Near-duplicate documents: MinHash bands, signature checks, exact confirmation, components.

Documents are linked when their sets of word shingles overlap by at least a given share
of the union. Texts with equal sets form a class, and only its smallest id goes on. Each
class gets many minima of universal hashes; classes that agree on all minima of a band
share a bucket. Instead of comparing all pairs of a bucket,

1. each member is compared with one small id that it shares a bucket with, and confirmed
   links are joined into components;
2. members are compared once with each other component whose smallest id shares a bucket;
3. only members that still lie in different components are compared with each other.

A pair is confirmed on its full shingle sets, after four bits of each minimum have shown
that it can be similar enough. Large groups of copies so cost one comparison a member,
and no link that joins two components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .shingles import mixed, shingle_set
from .storage import in_batches, stored

#: With these, a pair at a similarity of 0.75 shares no band once in 50,000 times.
BANDS, ROWS = 40, 5
#: Four bits of 16 minima each, as 64-bit numbers.
BIT_WORDS = 24
#: Size of the filter that keeps unique texts out of the comparison, in 64-bit numbers. It is
#: broadcast; when it fills up, more texts than needed go on, and results stay the same.
FILTER_WORDS = 2**18
#: Standard errors that the estimate from these bits may lie below the threshold.
SLACK = 4

_random = np.random.default_rng(7)
_HASHES = max(BANDS * ROWS, 16 * BIT_WORDS)
_FACTORS = _random.integers(0, 2**31, _HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = _random.integers(0, 2**32, _HASHES, dtype=np.uint32)


def minima(shingles: np.ndarray) -> np.ndarray:
    """Minimum of each universal hash over a set of shingles that isn't empty."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    low = np.full(len(_FACTORS), 2**32 - 1, np.uint32)
    for start in range(0, len(x), 2048):
        np.minimum(low, (x[start:start + 2048] * _FACTORS + _TERMS).min(axis=0), out=low)
    return low


def _sketch(shingles: np.ndarray) -> tuple[bytes, list[int], list[int]]:
    key = np.array([len(shingles), shingles.sum(), mixed(shingles + np.uint64(1)).sum()], "<u8")
    if not len(shingles):
        return key.tobytes(), [], [0] * BIT_WORDS
    low = mixed(minima(shingles).astype(np.uint64) + np.uint64(1))
    bands = np.arange(BANDS, dtype=np.uint64)
    for column in low[:BANDS * ROWS].reshape(BANDS, ROWS).T:
        bands = mixed(bands * np.uint64(31) + column)
    fours = (low[:16 * BIT_WORDS] & np.uint64(15)).astype(np.uint8)
    bits = (fours[::2] | fours[1::2] << 4).view(np.int64)
    return key.tobytes(), bands.view(np.int64).tolist(), bits.tolist()


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per document: set size, a key of the whole set, band keys and signature bits."""
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), words) for text in batch.column(1)]
            keys, bands, bits = zip(*map(_sketch, sets)) if sets else ((), (), ())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "n_shingles": pa.array(map(len, sets), pa.int64()),
                "set_key": pa.array(keys, pa.binary()),
                "bands": pa.array(bands, pa.list_(pa.int64())),
                "bits": pa.array(bits, pa.list_(pa.int64()))})

    return in_batches(docs, sketched, "doc_id long, n_shingles long, set_key binary, "
                                      "bands array<long>, bits array<long>")


def _alike(a: str, b: str, threshold: float) -> str:
    """SQL condition: the signature bits of ``a`` and ``b`` allow this similarity.

    Four bits of unequal minima still agree once in 16 times.
    """
    n, share = 16 * BIT_WORDS, (1 - threshold) * 15 / 16
    most = n * share + SLACK * (n * share * (1 - share)) ** 0.5
    differ = " + ".join(
        f"bit_count(({x} | shiftright({x}, 1) | shiftright({x}, 2) | shiftright({x}, 3)) & {0x1111111111111111})"
        for x in (f"({a}[{i}] ^ {b}[{i}])" for i in range(BIT_WORDS)))
    return f"{differ} <= {most}"


def confirmed(pairs: DataFrame, texts: DataFrame, words: int, threshold: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets reach the threshold."""
    hundredths = round(100 * threshold)

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[int, np.ndarray] = {}
            keep = []
            for a, b, text_a, text_b in zip(*(c.to_pylist() for c in batch.columns)):
                for i, text in ((a, text_a), (b, text_b)):
                    if i not in known:
                        known[i] = shingle_set(text, words)
                both = len(np.intersect1d(known[a], known[b], assume_unique=True))
                keep.append(100 * both >= hundredths * (len(known[a]) + len(known[b]) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    of = lambda end: texts.select(F.col("doc_id").alias(end), F.col("text").alias(f"text_{end}"))
    both = pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "text_a", "text_b")
    return in_batches(both, passing, "a long, b long")


def marked(docs: DataFrame, some: DataFrame) -> DataFrame:
    """``docs`` with a column ``likely``: true if the id is in ``some``, and for a few others.

    Texts stay where they are; only a filter of fixed size is sent to them. Null ids are never in.
    """
    word = F.expr(f"pmod(shiftright(xxhash64(doc_id), 6), {FILTER_WORDS})")
    bit = F.expr("shiftleft(1L, cast(pmod(xxhash64(doc_id), 64) as int))")
    known = some.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("ids"))
    near = docs.withColumns({"word": word, "bit": bit}).join(F.broadcast(known), "word", "left")
    found = F.col("doc_id").isNotNull() & (F.coalesce("ids", F.lit(0)).bitwiseAND(F.col("bit")) != 0)
    return near.select(*docs.columns, found.alias("likely"))


def _placed(rows: DataFrame, end: str, component: DataFrame) -> DataFrame:
    """Add the component of the id in column ``end``; an id without links is its own."""
    name = f"component_{end}"
    named = component.select(F.col("node").alias(end), F.col("component").alias(name))
    return rows.join(named, end, "left").withColumn(name, F.coalesce(name, end))


def _extended(component: DataFrame, links: DataFrame) -> DataFrame:
    """Components after more links."""
    return connected_components(links.unionByName(
        component.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def near_duplicates(docs: DataFrame, threshold: float = 0.75, words: int = 5) -> DataFrame:
    """Group documents whose shingle sets overlap by ``threshold`` of their union or more.

    Returns a row for each row of ``docs`` (columns ``doc_id``, a unique integer, and
    ``text``; others are ignored): ``doc_id``, ``n_shingles``, ``component_id`` (smallest
    id reachable over links, its own included) and ``kept`` (it is that smallest one).
    Null, empty and blank texts have no shingles and are linked with nothing. An empty
    table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    drawn = stored(sketches(docs, words), "sketches")
    some = drawn.where("n_shingles > 0")
    classes = stored(some.groupBy("set_key").agg(F.min("doc_id").alias("a")), "classes")
    chosen = some.join(classes.select(F.col("a").alias("doc_id")), "doc_id", "left_semi")
    members = chosen.select("doc_id", F.explode("bands").alias("band"))
    buckets = (members.groupBy("band").agg(F.min("doc_id").alias("a"), F.count("*").alias("n"))
               .where("n > 1").drop("n"))
    members = stored(members.join(buckets, "band"), "buckets")
    bits = drawn.select("doc_id", "bands", "bits").join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    bits = stored(bits, "signatures")
    texts = stored(marked(docs, bits).where("likely").drop("likely"), "texts")

    def linked(pairs: DataFrame) -> DataFrame:
        """Confirmed links among pairs ``a``, ``b``."""
        of = lambda end: bits.select(F.col("doc_id").alias(end), F.col("bits").alias(f"bits_{end}"))
        alike = pairs.join(of("a"), "a").join(of("b"), "b").where(_alike("bits_a", "bits_b", threshold))
        return stored(confirmed(alike.select("a", "b"), texts, words, threshold), "links")

    led = members.where("a <> doc_id").select("a", F.col("doc_id").alias("b"))
    first = stored(led.groupBy("b").agg(F.min("a").alias("a")), "pairs")
    component = connected_components(linked(first))
    apart = (_placed(_placed(led.distinct(), "a", component), "b", component).where("component_a <> component_b")
             .join(first, ["a", "b"], "left_anti").groupBy("b", "component_a").agg(F.min("a").alias("a")))
    component = _extended(component, linked(apart))

    placed = _placed(members.select("band", "doc_id"), "doc_id", component).withColumnRenamed("component_doc_id", "component")
    mixed_buckets = (placed.groupBy("band", "component").count().groupBy("band")
                     .agg(F.count("*").alias("parts"), F.max_by("component", F.struct("count", "component")).alias("most"))
                     .where("parts > 1").drop("parts"))
    placed = stored(placed.join(mixed_buckets, "band").join(bits, "doc_id"), "mixed-buckets")
    rest = (placed.where("component <> most").alias("x").join(placed.alias("y"), "band")
            .where("x.component <> y.component and (y.component = y.most or x.doc_id < y.doc_id)")
            .where(_alike("x.bits", "y.bits", threshold))
            .where("array_intersect(x.bands, y.bands)[0] = band")  # one row a pair, however many buckets it shares
            .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
            .join(first, ["a", "b"], "left_anti"))
    component = _extended(component, stored(confirmed(rest, texts, words, threshold), "links"))

    classes = (classes.join(component.withColumnRenamed("node", "a"), "a", "left")
               .select("set_key", F.coalesce("component", "a").alias("component_id")))
    return (drawn.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
