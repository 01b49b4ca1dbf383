"""Mix sources to target weights by entropy balancing.

Each document gets a rate between 0 and ``MOST_COPIES``. Among all rates that give a source
its target number of words, entropy balancing takes those closest to equal shares, which are
exponentially tilted by document size. One multiplier a source fixes the tilt; it solves a
convex dual problem by Newton steps, each of which sums over a table of (source, size,
count). Rates are then rounded to whole copies by sequential Poisson sampling: documents
go up in a fixed random order until one would pass the source's target. Further passes fill
what is left with documents that still fit, those not yet taken first, and the one nearest in
size ends it. Everything runs as DataFrame operations; the driver sees one row a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

MOST_COPIES = 2
#: Newton steps stop when every source is within this share of its target.
TOLERANCE, MOST_STEPS = 1e-6, 60
#: Parts into which the order of a source is cut, and each part again, to find where a pass stops.
CELLS = 4096
#: Passes over the documents of a source, each with those that fit what the last one left.
PASSES = 3


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def shared_targets(sizes: dict, weights: dict, total: float, most: float = MOST_COPIES) -> dict:
    """Split ``total`` by weight; no source gets over ``most`` times its size, and what is
    cut off is shared again among the others."""
    targets, open_, left = {}, set(sizes), float(total)
    while open_:
        share = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if share * weights[s] >= most * sizes[s]}
        for s in full or open_:
            targets[s] = most * sizes[s] if full else share * weights[s]
        left -= sum(targets[s] for s in full)
        open_ = open_ - full if full else set()
    return targets


def _rate(tilt: Column) -> Column:
    return F.lit(float(MOST_COPIES)) / (1 + F.exp(-tilt))


def _tilts(counts: DataFrame, goals: list) -> dict:
    """Multiplier of each source. The sum over a source grows with it, so each Newton step
    that would leave the bracket known so far is replaced by its middle."""
    spark = counts.sparkSession
    at = {g["sid"]: 0.0 for g in goals if 0 < g["target"] < MOST_COPIES * g["source_size"] * (1 - 1e-9)}
    bracket = {s: [-1e6, 1e6] for s in at}
    target = {g["sid"]: g["target"] for g in goals}
    done = {g["sid"]: (1e9 if g["target"] > 0 else -1e9) for g in goals if g["sid"] not in at}
    for _ in range(MOST_STEPS):
        if not at:
            break
        now = spark.createDataFrame(list(at.items()), "sid int, tilt double")
        p = _rate(F.col("tilt") * F.col("scaled"))
        sums = (counts.join(F.broadcast(now), "sid").groupBy("sid")
                .agg(F.sum(F.col("count") * F.col("size") * p).alias("words"),
                     F.sum(F.col("count") * F.col("size") * F.col("scaled") * p * (1 - p / MOST_COPIES)).alias("slope")))
        for r in sums.collect():
            s, gap = r["sid"], r["words"] - target[r["sid"]]
            if abs(gap) <= TOLERANCE * target[s]:
                done[s] = at.pop(s)
                continue
            bracket[s][gap > 0] = at[s]
            step = at[s] - gap / r["slope"] if r["slope"] > 0 else float("inf")
            low, high = bracket[s]
            at[s] = step if low < step < high else (low + high) / 2 if max(-low, high) < 1e6 else 4 * at[s] + (1 if gap < 0 else -1)
    return done | at


def _reached(open_rows: DataFrame, cell: Column, name: str) -> DataFrame:
    """The cell of each source in which its missing words run out, and what is missing there."""
    cells = open_rows.groupBy("sid", cell.alias(name)).agg(F.sum("size").alias("words"), F.first("missing").alias("missing"))
    order = Window.partitionBy("sid").orderBy(name)
    before = F.coalesce(F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (cells.withColumn("before", before).where("before <= missing").groupBy("sid")
            .agg(F.max(name).alias(name), F.max(F.struct(name, F.col("missing") - F.col("before"))).alias("at"))
            .select("sid", name, F.col("at.col2").alias("missing")))


def _cut(waiting: DataFrame, n: int) -> DataFrame:
    """For each source the cell before which pass ``n`` stops, so as not to go beyond what is
    ``missing``, and the words still due then (``gap``)."""
    waiting = stored(waiting.select("sid", "size", _cell().alias("cell"), "missing"), "waiting")
    coarse, fine = F.floor(F.col("cell") / CELLS), F.col("cell") % CELLS
    first = F.broadcast(_reached(waiting, coarse, "coarse"))
    inside = waiting.drop("missing").join(first, "sid").where(coarse == F.col("coarse"))
    second = F.broadcast(_reached(inside, fine, "fine"))
    here = (inside.drop("missing").join(second, "sid").where(fine == F.col("fine")).groupBy("sid", "cell", "missing")
            .agg(F.sum("size").alias("here")))
    whole = F.col("here") <= F.col("missing")
    return here.select("sid", (F.col("cell") + whole.cast("long")).alias(f"end{n}"),
                       (F.col("missing") - F.when(whole, F.col("here")).otherwise(0)).alias(f"gap{n}"))


def _cell() -> Column:
    """The cell of ``place``, a row's place from 0 to 1 in its source's order."""
    return F.floor(F.col("place") * CELLS**2)


def _open(n: int) -> Column:
    """Whether a row may go up in pass ``n``."""
    if n == 0:
        return F.col("turn").isNotNull() & (F.col("size") > 0)
    return (F.col("copies") < MOST_COPIES) & (F.col("size") > 0) & (F.col(f"gap{n - 1}") >= F.col("size"))


def _placed(rows: DataFrame, n: int) -> DataFrame:
    """Rows with their ``place`` in the order of pass ``n``."""
    unit = (F.pmod(F.xxhash64("doc_id", "size", F.lit(n)), F.lit(2**40)) + 0.5) / 2**40
    return rows.withColumn("place", F.col("turn") / (1 + F.col("turn")) if n == 0 else (F.col("copies") + unit) / MOST_COPIES)


def _with_passes(rows: DataFrame, cuts: DataFrame, passes: int) -> DataFrame:
    """Rows with the cuts of their source and their ``copies`` after so many passes."""
    rows = rows.join(F.broadcast(cuts), "sid", "left").withColumn("copies", F.col("sure").cast("int"))
    for n in range(passes):
        up = _open(n) & (_cell() < F.col(f"end{n}"))
        rows = _placed(rows, n).withColumn("copies", F.col("copies") + F.coalesce(up, F.lit(False)).cast("int"))
    return rows


def _with_rates(rows: DataFrame, known: DataFrame, tilts: DataFrame) -> DataFrame:
    """Add to rows with ``doc_id``, ``source`` and ``size`` the sure copies and the turn for one more."""
    rows = rows.join(known, rows["source"].eqNullSafe(known["source"])).drop(known["source"])
    rate = _rate(F.col("tilt") * F.col("size") / F.col("mean"))
    unit = (F.pmod(F.xxhash64("doc_id", "size"), F.lit(2**40)) + 0.5) / 2**40
    return (rows.join(tilts, "sid").withColumn("rate", F.when(F.col("size") > 0, rate).otherwise(1.0))
            .withColumn("sure", F.floor(F.col("rate") + 1e-9))
            .withColumn("part", F.greatest(F.col("rate") - F.col("sure"), F.lit(0.0)))
            .withColumn("turn", F.when(F.col("part") > 1e-9, unit / F.col("part"))).drop("rate", "part", "tilt", "mean"))


def with_copies(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5) -> DataFrame:
    """One row for each of ``docs``: the row itself as ``doc``, and the columns that ``mix`` returns.

    Only sizes are stored and shuffled; the documents stay where they are.
    """
    spark = docs.sparkSession
    sized = docs.select(F.struct("*").alias("doc"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    sizes = stored(sized.drop("doc"), "sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")).collect()
    totals.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    size = {i: r["source_size"] for i, r in enumerate(totals)}
    target = shared_targets(size, {i: weights[i % len(weights)] for i in size}, share * sum(size.values())) if size else {}
    goals = [{"sid": i, "source": r["source"], "source_size": r["source_size"], "target": float(target[i]),
              "mean": max(1.0, r["source_size"] / r["n"])} for i, r in enumerate(totals)]
    schema = "sid int, source string, source_size long, target double, mean double"
    known = F.broadcast(spark.createDataFrame(goals, schema))
    rows = sizes.join(known, sizes["source"].eqNullSafe(known["source"])).withColumn("scaled", F.col("size") / F.col("mean"))
    counts = stored(rows.where("size > 0").groupBy("sid", "size", "scaled").count(), "size-counts")
    tilts = F.broadcast(spark.createDataFrame(list(_tilts(counts, goals).items()), "sid int, tilt double"))

    rows = stored(_with_rates(sizes, known, tilts), "rates")
    missing = rows.groupBy("sid").agg((F.first("target") - F.sum(F.col("sure") * F.col("size"))).alias("missing"))
    cuts = stored(_cut(_placed(rows, 0).where(_open(0)).join(F.broadcast(missing), "sid"), 0), "cuts")
    for n in range(1, PASSES):
        waiting = _placed(_with_passes(rows, cuts, n), n).where(_open(n)).withColumn("missing", F.col(f"gap{n - 1}"))
        cuts = cuts.join(_cut(waiting, n), "sid", "left")
        cuts = stored(cuts.withColumn(f"gap{n}", F.coalesce(f"gap{n}", f"gap{n - 1}")), "cuts")
    gap = F.col(f"gap{PASSES - 1}")
    off = F.abs(gap - F.col("size"))
    nearest = (_with_passes(rows, cuts, PASSES).where((F.col("copies") < MOST_COPIES) & (off < gap)).groupBy("sid")
               .agg(F.min(F.struct(off.alias("off"), "copies", "doc_id", "size")).alias("extra")))
    cuts = cuts.join(nearest, "sid", "left")
    added = F.col("doc_id").eqNullSafe(F.col("extra.doc_id")) & (F.col("size") == F.col("extra.size"))
    return (_with_passes(_with_rates(sized, known, tilts), cuts, PASSES)
            .withColumn("copies", F.col("copies") + F.coalesce(added, F.lit(False)).cast("int"))
            .select("doc", "doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mix(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5) -> DataFrame:
    """How often each document enters a mix of ``share`` times all words.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored. Sources in
    code point order, null last, take ``weights`` in turn. Returns ``doc_id``, ``source``,
    ``size`` (words), ``source_size``, ``target`` (words due to its source), ``copies`` (0 to
    2) and ``taken`` (copies times size). Texts without words (null, empty) are taken once and
    add nothing. Repeated rows are counted as rows and go up together. The same table gives the
    same mix.
    """
    return with_copies(docs.select("doc_id", "source", "text"), weights, share).drop("doc")
