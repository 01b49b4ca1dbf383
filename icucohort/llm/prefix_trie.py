"""Trie of the openings that conversations share.

Equal conversations form one class. Classes are sorted by their turns, so all that begin
alike lie next to each other. Sorted classes go to tasks in blocks; for each block

1. the number of first turns that neighbours share gives a row of common lengths, and a
   sparse table answers for any range of it what its least value is;
2. every prefix of every class searches, by halves, how far to the left and to the right
   neighbours share it. This interval holds its members;
3. running sums over the block turn intervals into counts.

Prefixes that reach over the end of a block are added up from their parts. A block knows
the class before and the one after it, so nothing is counted twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import join_small
from .mixing import word_count
from .storage import stored

#: Turns in a block of classes; one more class may lie over its end.
BLOCK_TURNS = 200_000
#: Prefixes that reach over blocks are broadcast up to this number, and joined by key beyond it.
MOST_BROADCAST = 500_000

_RANDOM = np.random.default_rng(11)
_BASES = (_RANDOM.integers(0, 2**62, 2, dtype=np.uint64) << np.uint64(2)) + np.uint64(3)


def sparse_table(values: np.ndarray) -> list[np.ndarray]:
    """Least values of all ranges whose length is a power of two."""
    table = [values]
    while 2 ** len(table) <= len(values):
        half = 2 ** (len(table) - 1)
        table.append(np.minimum(table[-1][:-half], table[-1][half:]))
    return table


def least_in(table: list[np.ndarray], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Least value from ``start`` to ``end`` (included) for each pair of positions."""
    level = np.frexp((end - start + 1).astype(float))[1] - 1
    out = np.empty(len(start), table[0].dtype)
    for k in np.unique(level):
        at = level == k
        out[at] = np.minimum(table[k][start[at]], table[k][end[at] - 2**k + 1])
    return out


def extents(shared: np.ndarray, at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last class that share the first ``depth`` turns of the class ``at``.

    ``shared[i]`` is the number of first turns that class i has in common with the one before.
    """
    table = sparse_table(shared)
    left, right = at.copy(), at.copy()
    for k in reversed(range(len(table))):
        start = left - 2**k + 1  # the common lengths between left - 2**k and left
        ok = (start >= 1) & (table[k][np.clip(start, 0, len(table[k]) - 1)] >= depth)
        left = np.where(ok, left - 2**k, left)
        ok = (right + 2**k < len(shared)) & (table[k][np.clip(right + 1, 0, len(table[k]) - 1)] >= depth)
        right = np.where(ok, right + 2**k, right)
    return left, right


def _common(a: bytes | None, b: bytes | None) -> int:
    """Number of first turns that two classes share; -1 if there is no such neighbour."""
    if a is None or b is None:
        return -1
    n = min(len(a), len(b)) // 16
    same = np.frombuffer(a, "<u8", 2 * n) == np.frombuffer(b, "<u8", 2 * n)
    return n if same.all() else int(same.argmin()) // 2


def _running(values: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(values)))


def block_nodes(paths: list[bytes], words: list[list[int]], sizes: list[int], least: list[int],
                before: bytes | None, after: bytes | None) -> dict[str, np.ndarray]:
    """The part that one block of sorted classes has in each node of the trie.

    A class is a path of 16 bytes a turn, with ``words`` of each turn, ``sizes`` members and
    the ``least`` id among them. ``before`` and ``after`` are the neighbouring paths.
    """
    lengths = np.array([len(p) // 16 for p in paths])
    ends = [before, *paths, after]
    shared = np.array([_common(a, b) for a, b in zip(ends, ends[1:])])
    own, following = shared[:-1], shared[1:]
    sizes, least = np.array(sizes, np.int64), np.array(least, np.int64)

    # One row for each prefix of each class, from no turn to all.
    at = np.repeat(np.arange(len(paths)), lengths + 1)
    first_row = _running(lengths + 1)[:-1]
    depth = np.arange(len(at)) - first_row[at]
    turn_words = np.zeros(len(at), np.int64)
    turn_words[depth > 0] = np.concatenate([np.asarray(w, np.int64) for w in words])
    running = np.cumsum(turn_words)
    read = running - (running - turn_words)[first_row][at]  # words up to this depth
    whole = read[first_row + lengths]

    # Two sums over the hashes of the turns name a prefix in all blocks.
    turns = np.zeros((len(at), 2), np.uint64)
    turns[depth > 0] = np.frombuffer(b"".join(paths), "<u8").reshape(-1, 2)
    keys = []
    for lane, base in enumerate(_BASES):
        powers = np.multiply.accumulate(np.full(lengths.max() + 1, base, np.uint64))
        sums = np.cumsum(turns[:, lane] * powers[depth])
        keys.append((sums - sums[first_row][at]).view(np.int64))

    inside = own.copy()
    inside[0] = -1
    left, right = extents(inside, at, depth)
    mine = left == at  # one class, the first, speaks for all that share a prefix
    row, at, depth, right = np.flatnonzero(mine), at[mine], depth[mine], right[mine]
    above = np.maximum(depth - 1, 0)
    members = _running(sizes)[right + 1] - _running(sizes)[at]

    # Words of the nodes below: those that begin at a class are the turns it shares with none before.
    begun = whole - read[first_row + np.maximum(own, 0)]
    below = _running(begun)[right + 1] - _running(begun)[at + 1]
    below += whole[at] - read[first_row[at] + np.maximum(above, np.maximum(own[at], 0))]
    read_by_members = _running(sizes * whole)[right + 1] - _running(sizes * whole)[at]
    leaves = _running(following < lengths)

    parent_at = extents(inside, at, above)[0]
    parent_row = first_row[parent_at] + above
    parent = np.searchsorted(row, parent_row)
    children = np.bincount(parent[(depth > 0) & (depth > own[at])], minlength=len(row))
    smallest = least_in(sparse_table(least), at, right)
    return {
        "key_a": keys[0][row], "key_b": keys[1][row], "depth": depth, "conv_id": smallest,
        "parent_a": keys[0][parent_row], "parent_b": keys[1][parent_row], "parent_conv_id": smallest[parent],
        "n_convs": members, "n_children": children, "n_leaves": leaves[right + 1] - leaves[at],
        "saved_tokens": read_by_members - members * read[first_row[at] + above] - below,
        "ending": np.where(depth == lengths[at], at, -1),
    }


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ids of equal neighbours: rows are sorted by path and id."""
    for batch in batches:
        paths, ids = batch.column(0).to_pylist(), batch.column(2).to_pylist()
        starts = [i for i in range(len(paths)) if i == 0 or paths[i] != paths[i - 1]]
        ends = starts[1:] + [len(paths)]
        yield pa.RecordBatch.from_pydict({
            "path": pa.array([paths[i] for i in starts], pa.binary()),
            "words": batch.column(1).take(pa.array(starts, pa.int64())),
            "least": pa.array([ids[i] for i in starts], pa.int64()),
            "size": pa.array([b - a for a, b in zip(starts, ends)], pa.int64()),
            "ids": pa.array([",".join(map(str, ids[a:b])) for a, b in zip(starts, ends)], pa.string())})


def _classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each class, with the hash of all its ids; runs are sorted by path and first id."""
    names = ["path", "words", "least", "size", "ends_sha256"]
    words_type, held, digest = pa.list_(pa.int64()), None, None
    types = [pa.binary(), words_type, pa.int64(), pa.int64(), pa.string()]
    for batch in batches:
        done = []
        for path, words, least, size, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if held and held[0] == path:
                held[3] += size
                digest.update(b"," + ids.encode())
                continue
            if held:
                done.append([*held, digest.hexdigest()])
            held, digest = [path, words, least, size], hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in done], t) for i, t in enumerate(types)], names)
    if held:
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip([*held, digest.hexdigest()], types)], names)


_NODE = ("key_a long, key_b long, depth long, conv_id long, parent_a long, parent_b long, parent_conv_id long, "
         "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


def _block(table: pa.Table) -> pa.Table:
    table = table.sort_by("path")
    of = {name: table[name].to_pylist() for name in ("path", "words", "size", "least", "ends_sha256")}
    nodes = block_nodes(of["path"], of["words"], of["size"], of["least"],
                        table["before"][0].as_py(), table["after"][-1].as_py())
    ending = nodes.pop("ending")
    columns = {name: pa.array(values.astype(np.int64)) for name, values in nodes.items()}
    ends = pa.array([of["ends_sha256"][i] if i >= 0 else None for i in ending.tolist()], pa.string())
    return pa.table(columns | {"ends_sha256": ends})


def _path(turns: Column) -> Column:
    """16 bytes for each turn, which depend on its role and text alone."""
    told = lambda t: F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]))
    return F.unhex(F.array_join(F.transform(turns, told), ""))


def _in_blocks(classes: DataFrame) -> DataFrame:
    """Sorted classes with their block; its first and last class know their outer neighbour."""
    sliced = stored(classes.repartitionByRange("path").withColumn("slice", F.spark_partition_id()), "slices")
    by_slice = Window.orderBy("slice")  # one row for each partition
    outer = sliced.groupBy("slice").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    outer = outer.select("slice", F.lag("last").over(by_slice).alias("earlier"), F.lead("first").over(by_slice).alias("later"))
    order = Window.partitionBy("slice").orderBy("path")
    turns = F.sum(F.size("words") + 1).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    blocks = sliced.withColumn("block", F.floor(turns / BLOCK_TURNS))
    begins = ~F.col("block").eqNullSafe(F.lag("block").over(order))
    stops = ~F.col("block").eqNullSafe(F.lead("block").over(order))
    blocks = blocks.withColumns({"before": F.when(begins, F.lag("path").over(order)),
                                 "after": F.when(stops, F.lead("path").over(order)), "begins": begins, "stops": stops})
    return blocks.join(F.broadcast(outer), "slice").withColumns({
        "before": F.when(F.col("begins"), F.coalesce("before", "earlier")),
        "after": F.when(F.col("stops"), F.coalesce("after", "later"))}).drop("earlier", "later", "begins", "stops")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every distinct opening of the conversations, as a node of a trie.

    ``conversations`` has ``conv_id`` (integer) and ``turns``, an array of (role, text) in
    order; other columns are ignored. Null roles and texts count as empty, a null array as one
    without turns. A repeated conversation counts as often as it occurs. Rows without
    ``conv_id`` are left out, as members are told by their ids.

    A node stands for the first ``depth`` turns of its members, the conversations that begin so.
    Depth 0 is the root, of which all are members. Returns for each node

    * ``conv_id``: its smallest member; with ``depth`` it names the node;
    * ``parent_conv_id``: the same of the node one turn shorter, null for the root;
    * ``n_convs``, ``n_children``, ``n_leaves``: members, nodes one turn longer, and nodes
      without longer ones from here on;
    * ``saved_tokens``: words that need not be read again when each node from here on is read
      once instead of once a member;
    * ``ends_sha256``: SHA-256 of the ids, in order, of members that have no further turn.

    An empty table gives no rows.
    """
    of = lambda t, name: F.coalesce(t[name].cast("string"), F.lit("")).alias(name)
    turns = F.transform(F.coalesce("turns", F.array()), lambda t: F.struct(of(t, "role"), of(t, "text")))
    told = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), turns.alias("turns"))
    told = stored(told.select(_path(F.col("turns")).alias("path"),
                              F.transform("turns", lambda t: word_count(t["text"])).alias("words"), "conv_id"), "paths")
    runs = (told.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
            .mapInArrow(_runs, "path binary, words array<long>, least long, size long, ids string"))
    classes = (runs.repartition("path").sortWithinPartitions("path", "least")
               .mapInArrow(_classes, "path binary, words array<long>, least long, size long, ends_sha256 string"))
    parts = _in_blocks(classes).groupBy("slice", "block").applyInArrow(_block, _NODE)
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = stored(parts.groupBy("key_a", "key_b", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256"), F.count("*").alias("parts"),
        F.min("parent_a").alias("parent_a"), F.min("parent_b").alias("parent_b"),
        F.min("parent_conv_id").alias("parent_conv_id"), *sums), "nodes")
    # A node inside a block knows its parent there, unless that one has members in other blocks.
    wide = nodes.where("parts > 1").select(F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"),
                                           (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("wide_parent"))
    named = join_small(nodes, wide, ["parent_a", "parent_b", "depth"], "left", max_rows=MOST_BROADCAST)
    return named.select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("wide_parent", "parent_conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
