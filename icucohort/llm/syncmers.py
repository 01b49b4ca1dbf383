"""Document fingerprints from closed syncmers over words.

Each run of ``K`` words is a k-mer. It is chosen if the smallest hash among its words is that
of its first or last word. The choice depends on the run alone, so a passage gives the same
anchors in every text that holds it, wherever it stands. The fingerprint has every anchor of
the text with its position, so shared passages can be lined up however long the texts are.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K = 3


def _word_hashes(text: Column) -> Column:
    words = F.split(F.trim(F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", "     ")), " +")
    return F.transform(words, lambda w: F.xxhash64(w))


def _anchors(words: Column) -> Column:
    """Hashes and positions of the chosen k-mers; a text in which none is chosen is one k-mer."""
    def anchor(run: Column, at: Column) -> Column:
        return F.struct(run.alias("hash"), at.cast("int").alias("at"))

    def chosen(first: Column, i: Column) -> Column:
        run = [first, *(F.get(words, i + j) for j in range(1, K))]
        edge = F.least(run[0], run[-1]) <= F.least(*run[1:-1], F.lit(2**63 - 1))
        return F.when(run[-1].isNotNull() & edge, anchor(F.xxhash64(*run), i))

    every = F.array_compact(F.transform(words, chosen))
    return F.when(F.size(every) > 0, every).otherwise(F.array(anchor(F.xxhash64(words), F.lit(0))))


def fingerprints(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Add a fingerprint column for each text column: ``texts`` maps text to new column.

    A fingerprint is an array of anchors in text order: ``hash``, and ``at``, the number of its
    first word from 0. Null and empty texts share one; equal texts have equal ones; a column of
    the new name is replaced.
    """
    hashed = docs.withColumns({f"__words_{new}": _word_hashes(F.col(old)) for old, new in texts.items()})
    return (hashed.withColumns({new: _anchors(F.col(f"__words_{new}")) for new in texts.values()})
            .drop(*(f"__words_{new}" for new in texts.values())))


def likeness(a: Column, b: Column) -> Column:
    """Share of two texts' different anchors that they have in common, 0 to 1, from fingerprints."""
    a, b = (F.array_distinct(x.getField("hash")) for x in (a, b))
    return 2 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal text: for each anchor 16 digits of hash and 8 of position."""
    digits = lambda x, n: F.lpad(F.hex(x), n, "0")
    return F.array_join(F.transform(fingerprint, lambda x: F.concat(digits(x["hash"], 16), digits(x["at"], 8))), "")
