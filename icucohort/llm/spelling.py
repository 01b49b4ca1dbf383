"""Spelling variants: words that differ by one letter, found with indexes of their suffixes.

One edit leaves the first or the second half of a word as it is. Words are therefore dealt to
groups by the halves that a neighbour can share with them. Each group builds an FM-index of its
part of the vocabulary, with a delimiter after each word. A search matches the shared half
exactly and goes on over the other half, letter by letter, with one edit allowed; its state is
an interval of suffix ranks. The first halves are searched in an index of reversed words, so
both searches run from the end of a word to its start.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Words in a group. A half that more words share is cut into cells of this size.
GROUP_WORDS = 4000
#: Longer words are compared directly with those that share a half of them.
LONG = 200
#: Distance of the places at which an index keeps counts of all letters.
_STEP = 8


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters in ``text``, with A-Z in lower case.

    Null texts have none; repeated rows count again.
    """
    runs = F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0)))
    return docs.select("doc_id", runs.alias("word")).withColumn(
        "word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def one_edit(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced character makes ``a`` into ``b``."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) > len(b):
        a, b = b, a
    low, high = 0, len(a)  # the longest common start, by halves
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return a[low + (len(a) == len(b)):] == b[low + 1:]


class SuffixIndex:
    """FM-index of distinct words, each followed by its own delimiter (symbol 0)."""

    def __init__(self, words: list[str]):
        codes = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), "<u4")
        self.alphabet, text = np.unique(codes, return_inverse=True)
        ends = np.flatnonzero(text == 0)
        rank = text + len(words)
        rank[ends] = np.arange(len(words))  # delimiters differ, so no comparison goes beyond them
        width = 1
        while True:
            beyond = np.concatenate((rank[width:], np.zeros(min(width, len(rank)), rank.dtype)))
            values, rank = np.unique(rank * (len(text) + len(self.alphabet)) + beyond, return_inverse=True)
            if len(values) == len(rank):
                break
            width *= 2
        suffixes = np.argsort(rank)
        self.before = np.where(suffixes > 0, text[suffixes - 1], 0)
        self.first = np.searchsorted(np.sort(text), np.arange(len(self.alphabet)))
        blocks = np.arange(len(text)) // _STEP
        counts = np.zeros((len(text) // _STEP + 2, len(self.alphabet)), np.int32)
        np.add.at(counts, (blocks + 1, self.before), 1)
        self.counts = counts.cumsum(axis=0, dtype=np.int32)
        self.padded = np.concatenate((self.before, np.full(_STEP, -1)))
        # Ranks at which a whole word starts, and the word.
        self.starts = np.flatnonzero(self.before == 0)
        self.word_of = np.searchsorted(ends, suffixes)
        self.size = len(words)

    def code(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Letters of all words as symbols (-1 if not in the index), and where each word starts."""
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        at = np.minimum(np.searchsorted(self.alphabet, letters), len(self.alphabet) - 1)
        starts = np.concatenate(([0], np.cumsum([len(w) for w in words])))
        return np.where(self.alphabet[at] == letters, at, -1), starts

    def _rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        block, rest = position // _STEP, position % _STEP
        found = self.counts[block, symbol].astype(np.int64)
        for i in range(_STEP):
            found += (i < rest) & (self.padded[np.minimum(block * _STEP + i, len(self.padded) - 1)] == symbol)
        return found

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the suffixes that begin with ``symbol`` and go on as those given."""
        known = np.maximum(symbol, 0)
        low, high = self.first[known] + self._rank(known, low), self.first[known] + self._rank(known, high)
        return low, np.where(symbol > 0, high, low)

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of interval and letter for all letters that occur before an interval's suffixes."""
        sizes = high - low
        which = np.repeat(np.arange(len(low)), sizes)
        at = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(low, sizes)
        pairs = np.unique(which * len(self.alphabet) + self.before[at])
        which, letter = np.divmod(pairs, len(self.alphabet))
        return which[letter > 0], letter[letter > 0]


def neighbours(words: list[str], queries: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of query and word one edit apart that share the query's last ``exact`` letters."""
    index = SuffixIndex(words)
    letters, starts = index.code(queries)
    query = np.arange(len(queries))
    low, high = np.zeros(len(queries), np.int64), np.full(len(queries), index.size)
    left = np.diff(starts)  # letters still to be matched
    stop = left - exact
    while (going := left > stop).any():
        at = np.flatnonzero(going)
        low[at], high[at] = index.extend(letters[starts[query[at]] + left[at] - 1], low[at], high[at])
        left[at] -= 1
        keep = low < high
        query, low, high, left, stop = query[keep], low[keep], high[keep], left[keep], stop[keep]

    pairs, edited = [np.zeros(0, np.int64)], [np.zeros((4, 0), np.int64)]
    state = np.stack((query, left, low, high))
    long = np.diff(starts)[query] > LONG
    for q, _, a, b in state[:, long].T:
        pairs.append(np.array([q * index.size + w for w in index.word_of[a:b] if one_edit(queries[q], words[w])], np.int64))
    state = state[:, ~long]
    while state.shape[1]:
        query, left, low, high = state
        which, letter = index.letters_before(low, high)
        into = index.extend(letter, low[which], high[which])
        edited.append(np.stack((query[which], left[which], *into)))  # one more letter in the word
        more = left > 0
        edited.append(np.stack((query, left - 1, low, high))[:, more])  # one letter less
        wanted = np.where(more, letters[np.minimum(starts[query] + left - 1, len(letters) - 1)], 0)
        other = more[which] & (letter != wanted[which])
        edited.append(np.stack((query[which], left[which] - 1, *into))[:, other])  # another letter
        state = np.stack((query, left - 1, *index.extend(wanted, low, high)))[:, more]
        state = state[:, state[2] < state[3]]

    state = np.concatenate(edited, axis=1)
    while state.shape[1]:
        query, left, low, high = state
        whole = left == 0
        first = np.minimum(np.searchsorted(index.starts, low[whole]), len(index.starts) - 1)
        found = (index.starts[first] >= low[whole]) & (index.starts[first] < high[whole])
        pairs.append(query[whole][found] * index.size + index.word_of[index.starts[first[found]]])
        query, left, low, high = state[:, ~whole]
        state = np.stack((query, left - 1, *index.extend(letters[starts[query] + left - 1], low, high)))
        state = state[:, state[2] < state[3]]
    return np.divmod(np.unique(np.concatenate(pairs)), index.size)


def _near_in_group(table: pa.Table) -> pa.Table:
    """Near words of one group: ``exact`` is null for words of the index and set for queries."""
    seek, text, exact, n = (table[c].to_pylist() for c in ("side", "text", "exact", "n"))
    counts = {t: c for t, e, c in zip(text, exact, n) if e is None}
    queries = [(t, e) for t, e in zip(text, exact) if e is not None]
    out = []
    if counts and queries:
        words = list(counts)
        found = neighbours(words, [t for t, _ in queries], np.array([e for _, e in queries]))
        for q, w in zip(*(f.tolist() for f in found)):
            (word, shared), near = queries[q], words[w]
            if seek[0] == "first":
                out.append((word[::-1], near[::-1], counts[near]))
            elif not near.startswith(word[:len(word) - shared]):  # else found by its first half
                out.append((word, near, counts[near]))
    return pa.table({name: pa.array([row[i] for row in out], kind) for i, (name, kind) in enumerate(
        (("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())))})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Every pair (``word``, ``near``) of words one edit apart, with the count ``near_n``.

    ``vocabulary`` has each ``word`` once, with its count ``n``, and is read several times. Words
    of one letter have no half to share and are left out.
    """
    sides = []
    for side, text, half in (("first", F.reverse("word"), "floor({} / 2)"), ("last", F.col("word"), "ceil({} / 2)")):
        own = vocabulary.where("length(word) > 1").select(F.lit(side).alias("side"), text.alias("text"), "n")
        halves = F.expr("array_distinct(array(%s))" % ", ".join(half.format(f"(length(text) + {d})") for d in (-1, 0, 1)))
        index = own.withColumns({"half": F.explode(halves), "exact": F.lit(None).cast("long")}).where("half > 0")
        sides += [index, own.withColumn("half", F.expr(half.format("length(text)"))).withColumn("exact", F.col("half"))]
    rows = sides[0].unionByName(sides[1]).unionByName(sides[2]).unionByName(sides[3])
    rows = rows.withColumn("key", F.expr("xxhash64(side, right(text, cast(half as int)))")).drop("half")
    crowded = (rows.where("exact is null").groupBy("key").count().where(f"count > {GROUP_WORDS}")
               .select("key", F.ceil(F.col("count") / GROUP_WORDS).alias("cells")))
    groups = vocabulary.count() * 4 // GROUP_WORDS + 1
    # A crowded half has cells * cells groups: each part of its words meets each part of its queries.
    part = F.expr("pmod(xxhash64(text), cells)")
    cell = F.when(F.col("exact").isNull(), part * F.col("cells") + F.col("other")).otherwise(F.col("other") * F.col("cells") + part)
    dealt = (rows.join(crowded, "key", "left")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("cells") - 1, F.lit(0)))))
             .withColumns({"cell": F.coalesce(cell, F.lit(-1)),
                           "bucket": F.when(F.col("cells").isNull(), F.pmod("key", F.lit(groups))).otherwise(F.col("key"))}))
    return (dealt.groupBy("side", "bucket", "cell")
            .applyInArrow(_near_in_group, "word string, near string, near_n long"))


def spelling_groups(words: DataFrame, least_length: int = 5, least_count: int = 3, ratio: float = 2) -> DataFrame:
    """Group the words of a corpus with the more frequent forms that they are variants of.

    ``words`` has a row for each occurrence of a ``word``; other columns are ignored. Words with
    fewer than ``least_length`` characters or ``least_count`` occurrences take no part, nor do
    nulls. Returns for each other word

    * ``n``: its occurrences, and ``n_near``: how many words are one edit away;
    * ``form``: the most frequent of those (of equal ones the first by code point), if it occurs
      at least ``ratio`` times as often, which must be over 1; else null; ``form_n``: its count;
    * ``root``: the last word when one follows forms from here; the word itself without a form.

    An empty table gives no rows.
    """
    if ratio <= 1:
        raise ValueError("forms must be more frequent than their variants")
    counted = words.where(f"length(word) >= {int(least_length)}").groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = stored(counted.where(F.col("n") >= least_count), "vocabulary")
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    forms = vocabulary.join(best, "word", "left").withColumn("more", F.expr(f"-best.less >= {float(ratio)} * n"))
    forms = stored(forms.select("word", F.expr("if(more, best.form, null)").alias("form"), "n",
                                F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                F.expr("if(more, -best.less, null)").alias("form_n")), "forms")
    # Counts grow along a chain of forms, so it is short; each step doubles the distance covered.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        longer = stored(roots.join(onward, "root", "left"), "roots")
        roots = longer.select("word", F.coalesce("onward", "root").alias("root"))
        if longer.where("onward is not null").isEmpty():
            break
    return (forms.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
