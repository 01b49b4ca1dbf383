"""Move stored documents to new shard capacities with the fewest bytes transferred.

Documents lie in blocks (by a hash of their text, so equal texts stay together), blocks in
shards. From the old shard sizes and the new capacities a minimum-cost flow gives the bytes
to send from each shard to each other; blocks are chosen to fill these transfers. Files hold
a few neighbouring blocks of one shard, and only files that lose blocks are written anew.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordered import row_index
from ..session import run_folder

#: Blocks before heavy ones are split, and file groups of a shard. Both bound what the
#: driver plans with, at any size of the data.
BLOCKS, FILE_GROUPS = 4096, 16
#: A block heavier than this share of a shard is split into as many blocks by a second hash of
#: the text. Only a text that no shard could hold alone is split by id.
HEAVY, SPLITS = 0.25, 64
#: Blocks heavier than this share of a shard are placed before the others.
BULKY = 0.05
#: Share of a shard that may be missing from a transfer.
EVEN = 0.001


def cheapest_flow(supply: list[int], capacity: list[int], cost: list[list[int]]) -> list[list[int]]:
    """Units to send from each supplier to each receiver at the least total cost.

    Sends along cheapest paths, which may take back earlier units, until nothing is left.
    ``capacity`` must hold all of ``supply``.
    """
    n, m = len(supply), len(capacity)
    flow = [[0] * m for _ in range(n)]
    left, room = list(supply), list(capacity)
    while any(left):
        far = [0 if x else math.inf for x in left] + [math.inf] * m
        came: list[int | None] = [None] * (n + m)
        for _ in range(n + m):
            changed = False
            for i in range(n):
                for j in range(m):
                    for a, b, c in ((i, n + j, cost[i][j]), (n + j, i, -cost[i][j])):
                        if (a < n or flow[i][j]) and far[a] + c < far[b]:
                            far[b], came[b], changed = far[a] + c, a, True
            if not changed:
                break
        end = min((j for j in range(m) if room[j]), key=lambda j: far[n + j])
        path, node = [], n + end
        while came[node] is not None:
            path.append((came[node], node))
            node = came[node]
        units = min(left[node], room[end], *(flow[b][a - n] for a, b in path if a >= n))
        for a, b in path:
            if a < n:
                flow[a][b - n] += units
            else:
                flow[b][a - n] -= units
        left[node] -= units
        room[end] -= units
    return flow


def placed_first(blocks: list[tuple[str, int, int]], capacity: list[int]) -> tuple[dict[str, int], list[int]]:
    """Shard of each bulky block, and the room that is left: where it lies if it fits, else in the emptiest shard."""
    room, found = list(capacity), {}
    for name, s, size in sorted(blocks, key=lambda b: (-b[2], b[0])):
        to = s if s < len(room) and room[s] >= size else max(range(len(room)), key=lambda t: (room[t], -t))
        room[to] -= size
        found[name] = to
    return found, [max(0, r) for r in room]


def moves(blocks: list[tuple[str, int, int]], shards: int) -> dict[str, int]:
    """New shard of each block that has to move, for ``shards`` shards of near equal size.

    ``blocks`` lists name, old shard and bytes. Earlier blocks of a shard are sent first, so
    neighbours in the list leave together; a remainder below ``EVEN`` of a shard stays.
    """
    old = sorted({s for _, s, _ in blocks} | set(range(shards)))
    total = sum(b for _, _, b in blocks)
    capacity = [total // shards + (s < total % shards) for s in range(shards)]
    bulky, capacity_left = placed_first([b for b in blocks if b[2] > BULKY * capacity[0]], capacity)
    found = {name: bulky[name] for name, s, _ in blocks if bulky.get(name, s) != s}
    blocks = [b for b in blocks if b[0] not in bulky]
    held = {s: sum(b for _, at, b in blocks if at == s) for s in old}
    flow = cheapest_flow([held[s] for s in old], capacity_left, [[int(s != t) for t in range(shards)] for s in old])
    for i, s in enumerate(old):
        own = [b for b in blocks if b[1] == s]
        due = {t: flow[i][t] for t in range(shards) if t != s and flow[i][t]}
        for name, _, size in own:
            to = max(due, key=lambda t: (due[t], -t), default=None)
            if to is not None and (s >= shards or due[to] >= max(size, EVEN * capacity[0])):
                due[to] -= size
                found[name] = to
    return found


#: Columns of stored documents; ``files`` is the folder that a block's group lies in.
STORED = "doc_id long, text string, size long, block string, shard int, files string"


@dataclass
class Layout:
    """Where the documents lie: folders of Parquet files, each with a condition on ``block``
    and, for folders written anew, nothing left out."""

    kept: str
    rewritten: str
    groups: list[str]
    moved: dict[str, int]

    def read(self, spark: SparkSession) -> DataFrame:
        """All documents with their new ``shard``."""
        old = spark.read.schema(STORED).parquet(self.kept).where(~F.col("files").isin(self.groups))
        new = spark.read.schema(STORED).parquet(self.rewritten)
        return old.select("doc_id", "text", "size", "block", "shard").unionByName(
            new.select("doc_id", "text", "size", "block", "shard"))


def stored_in_shards(docs: DataFrame, shards: int, growth: int = 2) -> str:
    """Write documents into ``shards`` shards by ranges of blocks; returns the folder.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out. A document counts its
    UTF-8 bytes and one more; a null text has no bytes and lies with empty ones. Repeated rows
    and rows without an id are kept; an empty table gives empty shards. Equal texts lie together
    unless they exceed a shard of a layout that is larger by ``growth`` shards.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    docs = docs.select(F.col("doc_id").cast("long"), "text", size.alias("size"), F.pmod(F.xxhash64(text), F.lit(BLOCKS)).alias("number"))
    weights = {r["number"]: r["bytes"] for r in docs.groupBy("number").agg(F.sum("size").alias("bytes")).collect()}
    capacity = sum(weights.values()) / (shards + growth)
    heavy = [n for n, w in weights.items() if w > HEAVY * capacity]
    split = F.when(F.col("number").isin(heavy), F.pmod(F.xxhash64(text, F.lit(1)), F.lit(SPLITS))).otherwise(0)
    docs, part = docs.withColumn("split", split), F.lit(0)
    parts = docs.where(F.col("number").isin(heavy)).groupBy("number", "split").agg(F.sum("size").alias("bytes"))
    for r in parts.where(F.col("bytes") > capacity).collect():
        pieces = F.pmod(F.xxhash64("doc_id"), F.lit(math.ceil(r["bytes"] / capacity / BULKY)))
        part = F.when((F.col("number") == r["number"]) & (F.col("split") == r["split"]), pieces).otherwise(part)
    part = F.col("split") + SPLITS * part
    shard = F.floor(F.pmod(F.col("number") + part * (BLOCKS // 8 + 1), F.lit(BLOCKS)) * shards / BLOCKS).cast("int")
    group = F.concat_ws("-", shard, F.pmod("number", F.lit(FILE_GROUPS)))
    laid = (docs.withColumn("block", F.concat_ws(".", "number", part)).withColumn("shard", shard)
            .withColumn("files", group).drop("number", "split"))
    folder = run_folder(docs.sparkSession, "shards")
    laid.hint("rebalance", "files").write.partitionBy("files").parquet(folder)
    return folder


def reshard(spark: SparkSession, folder: str, shards: int) -> Layout:
    """Spread stored documents over ``shards`` shards of near equal size.

    Writes only file groups that lose blocks, in a new folder; the old files stay, so readers
    of the old layout and a repeated run are safe.
    """
    at = spark.read.schema(STORED).parquet(folder)
    blocks = at.groupBy("files", "block", "shard").agg(F.sum("size").alias("bytes")).collect()
    blocks.sort(key=lambda r: (r["files"], -r["bytes"], r["block"]))
    moved = moves([(r["block"], r["shard"], r["bytes"]) for r in blocks], shards)
    groups = sorted({r["files"] for r in blocks if r["block"] in moved})
    target = run_folder(spark, "shards")
    to = spark.createDataFrame(list(moved.items()), "block string, to int")
    changed = at.where(F.col("files").isin(groups)).join(F.broadcast(to), "block", "left")
    changed.withColumn("shard", F.coalesce("to", "shard")).drop("to", "files").write.parquet(target)
    return Layout(folder, target, groups, moved)


def placed(spark: SparkSession, layout: Layout) -> DataFrame:
    """Each document's shard and its gapless place in it, in the order of ``doc_id``."""
    rows = layout.read(spark).select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "shard")
    slots = row_index(rows, [F.col("doc_id").asc_nulls_first(), F.col("text_crc32")], ["shard"], "slot")
    return slots.withColumn("slot", F.col("slot") - 1)
