"""Toxicity scores from a learned lexicon, tolerant of misspellings and aware of quotation.

Terms are learned from labelled texts: whole words, and stems shared by many word forms,
that occur in toxic texts and hardly in others. They form a trie. A Levenshtein automaton
runs over the trie together with each word of a text, so a long term is also found with one
letter added, dropped or changed. A near word that clean texts use is no misspelling, such as
"crown" beside "clown". States are built when first met and kept, which makes matching one
table step a letter. A term that stands in quotation marks or beside a
reporting word within a few words counts for less than one used as abuse.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import in_batches

#: Labelled rows that the lexicon and the score are fitted on, at most.
SAMPLE_ROWS = 20_000
#: A term must occur mostly in toxic sample texts, and so often that chance would hardly
#: bring forth one such term among exp(LEAST_EVIDENCE).
LEAST_SHARE, LEAST_EVIDENCE = 0.8, 11.0
#: Shortest term that may be misspelled, and shortest stem.
FUZZY_LENGTH, STEM_LENGTHS = 5, (4, 5, 6)
#: Words on each side of a term that tell quotation from abuse, and what a quoted term counts.
WINDOW, QUOTED_WEIGHT = 4, 0.25
REPORTING = frozenset("said says wrote called calls quote quoted quotes word term phrase slur".split())
_WORD = re.compile(r"\w+")
#: State of a word that has begun with a misspelled stem.
_BEGUN = (-1, 1)
_QUOTES = "\"'“”„‘’«»"
NONE, EXACT, FUZZY = 0, 1, 2


@dataclass
class Automaton:
    """Words and stems as a trie, run with at most one edit.

    A wrong first letter often makes another word ("monkey" for "donkey"), so it is allowed
    only on request. An edit of a stem lies before its last letter, or it would be a shorter stem.
    Terms in ``firm`` are only found as they are.
    """

    words: list[str]
    stems: list[str]
    any_letter: bool = False
    firm: frozenset[str] = frozenset()
    children: list[dict[str, int]] = field(default_factory=lambda: [{}])
    ends: dict[int, int] = field(default_factory=dict)
    stem_ends: dict[int, int] = field(default_factory=dict)

    def __post_init__(self):
        for term in self.words:
            self.ends[self._insert(term)] = 0 if term in self.firm else len(term)
        self.stem_ends = {self._insert(stem): 0 if stem in self.firm else len(stem) for stem in self.stems}
        self.states = {frozenset(): 0, frozenset([(0, 0)]): 1}
        self.members = [frozenset(), frozenset([(0, 0)])]
        self.steps: list[dict[str, int]] = [{}, {}]
        self.found = [NONE, NONE]

    def _insert(self, term: str) -> int:
        node = 0
        for letter in term:
            if letter not in self.children[node]:
                self.children[node][letter] = len(self.children)
                self.children.append({})
            node = self.children[node][letter]
        return node

    def _step(self, state: int, letter: str) -> int:
        after: set[tuple[int, int]] = set()
        for node, edits in self.members[state]:
            if (node, edits) == _BEGUN or node in self.stem_ends and not edits:
                after.add((node, edits))
                continue
            if (child := self.children[node].get(letter)) is not None:
                after.add((child, edits))
                if edits and self.stem_ends.get(child, 0) >= FUZZY_LENGTH:
                    after.add(_BEGUN)
            if (node or self.any_letter) and not edits:
                after.add((node, 1))  # a letter too many
                for skipped in self.children[node].values():
                    after.add((skipped, 1))  # another letter
                    if (child := self.children[skipped].get(letter)) is not None:
                        after.add((child, 1))  # a letter missing
                        if self.stem_ends.get(child, 0) >= FUZZY_LENGTH:
                            after.add(_BEGUN)
        key = frozenset(after)
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.steps.append({})
            self.found.append(self._result(key))
        new = self.steps[state][letter] = self.states[key]
        return new

    def _result(self, members: frozenset[tuple[int, int]]) -> int:
        if any(not edits and (node in self.ends or node in self.stem_ends) for node, edits in members):
            return EXACT
        if _BEGUN in members:
            return FUZZY
        near = {node for node, _ in members} | {
            child for node, edits in members if node and not edits for child in self.children[node].values()}
        return FUZZY if any(self.ends.get(node, 0) >= FUZZY_LENGTH for node in near) else NONE

    def match(self, word: str) -> int:
        """Whether a lower-case word is a term (``EXACT``), a misspelled one or neither."""
        state, steps = 1, self.steps
        for letter in word:
            after = steps[state].get(letter)
            state = self._step(state, letter) if after is None else after
            if not state:
                return NONE
        return self.found[state]


@dataclass
class Lexicon:
    """Learned terms, and the weights that turn what a text holds of them into a score.

    ``usual`` are words of clean texts that look like misspelled terms, ``firm`` are terms whose
    misspellings cannot be told from such words.
    """

    words: list[str]
    stems: list[str]
    weights: tuple[float, float, float] = (-4.0, 4.0, 1.0)
    usual: frozenset[str] = frozenset()
    firm: frozenset[str] = frozenset()

    def __post_init__(self):
        self.automaton = Automaton(self.words, self.stems, any_letter=True, firm=self.firm)
        self.known: dict[str, int] = {}

    def evidence(self, text: str | None) -> tuple[float, float]:
        """Weighted counts of exact and of misspelled terms in a whole text."""
        lower = (text or "").lower()
        hits = {}
        for word in set(_WORD.findall(lower)):
            if (kind := self.known.get(word)) is None:
                if len(self.known) >= 500_000:
                    self.known.clear()
                kind = self.known[word] = NONE if word in self.usual else self.automaton.match(word)
            if kind:
                hits[word] = kind
        if not hits:
            return 0.0, 0.0
        total = [0.0, 0.0, 0.0]
        words = list(_WORD.finditer(lower))
        for i, m in enumerate(words):
            if kind := hits.get(m[0]):
                total[kind] += QUOTED_WEIGHT if self._quoted(lower, words, i) else 1.0
        return total[EXACT], total[FUZZY]

    @staticmethod
    def _quoted(text: str, words: list[re.Match], i: int) -> bool:
        near = words[max(0, i - WINDOW):i + WINDOW + 1]
        before = text[near[0].start():words[i].start()]
        after = text[words[i].end():near[-1].end() + 1]
        marked = any(f" {q}" in f" {before}" for q in _QUOTES) and any(q in after for q in _QUOTES)
        return marked or any(w[0] in REPORTING for w in near)

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic; an empty or null text has the least score."""
        bias, exact, fuzzy = self.weights
        a, b = self.evidence(text)
        return float(1 / (1 + np.exp(-(bias + exact * np.log1p(a) + fuzzy * np.log1p(b)))))


def _terms(sample: DataFrame) -> tuple[list[str], list[str]]:
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}_]+"))
    words = F.filter(words, lambda w: F.length(w).between(3, 30))

    def begun(n: int) -> Column:
        longer = F.filter(words, lambda w: F.length(w) > n)
        starts = F.array_distinct(F.transform(longer, lambda w: F.substring(w, 1, n)))
        return F.transform(starts, lambda w: F.struct(w.alias("term"), F.lit(n).alias("stem")))

    whole_words = F.transform(words, lambda w: F.struct(w.alias("term"), F.lit(0).alias("stem")))
    terms = F.explode(F.concat(whole_words, *map(begun, STEM_LENGTHS)))
    counted = (sample.select("toxic", terms.alias("t")).groupBy("t.term", "t.stem")
               .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")))
    usual = sample.agg(F.avg("toxic")).first()[0]
    if not usual or usual == 1:
        return [], []
    share, clean = F.col("toxic") / F.col("n"), F.col("n") - F.col("toxic")
    evidence = F.col("toxic") * F.log(share / usual) + F.when(clean > 0, clean * F.log((1 - share) / (1 - usual))).otherwise(0)
    found = (counted.where((share >= LEAST_SHARE) & (evidence >= LEAST_EVIDENCE))
             .orderBy(F.desc("toxic"), "term", "stem").collect())  # no more than the sample holds
    whole = {r["term"]: r["toxic"] for r in found if not r["stem"]}
    stems: dict[str, int] = {}
    for r in sorted((r for r in found if r["stem"]), key=lambda r: -r["stem"]):
        # A stem is worth more than its forms only if no single one explains it.
        forms = [n for t, n in [*whole.items(), *stems.items()] if t.startswith(r["term"])]
        if r["toxic"] > 1.25 * max(forms, default=0):
            stems[r["term"]] = r["toxic"]
    shortest = [s for s in stems if not any(s != t and s.startswith(t) for t in stems)]
    return list(whole), shortest


def _near_words(sample: DataFrame, lexicon: Lexicon) -> dict[str, int]:
    """Words within one edit of a term that are mostly in clean texts, and in how many."""
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(w, toxic.as_py()) for toxic, text in zip(*batch.columns)
                     for w in set(_WORD.findall(text.as_py().lower())) if lexicon.automaton.match(w) == FUZZY]
            words, toxic = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "toxic": pa.array(toxic, pa.int32())})

    counted = (in_batches(sample, near, "word string, toxic int").groupBy("word")
               .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    return {r["word"]: r["clean"] for r in counted.where("clean > toxic").collect()}


def _firm(lexicon: Lexicon, near: dict[str, int]) -> frozenset[str]:
    """Terms near several words that a single clean text holds: new texts will bring more of them."""
    rare = [w for w, texts in near.items() if texts == 1]
    alone = [(t, Automaton([t], [], True)) for t in lexicon.words] + [(t, Automaton([], [t], True)) for t in lexicon.stems]
    return frozenset(t for t, found in alone if sum(found.match(w) != NONE for w in rare) > 1)


def _fitted(rows: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps.

    There is a slight pull to zero, and one of the weight of misspelled terms to that of exact
    ones: where the texts hold no misspellings, these count alike.
    """
    x = np.column_stack([np.ones(len(rows)), np.log1p(rows)])
    w, pull = np.zeros(3), np.array([[1e-3, 0, 0], [0, 0.1, -0.05], [0, -0.05, 0.05]])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, x.T @ (toxic - p) - pull @ w)
        w += np.clip(step, -2, 2)
    return float(w[0]), max(0.0, float(w[1])), max(0.0, float(w[2]))


def learn(docs: DataFrame, labels: DataFrame, allowed: Column | None = None) -> Lexicon:
    """Learn terms and weights from labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are ignored), and ``allowed``
    says which of its rows may be used. At most ``SAMPLE_ROWS`` of them, chosen by a hash,
    are read. Without labelled texts the lexicon is empty and all scores are low.
    """
    rows = labels.where(F.col("toxic").isNotNull())
    if allowed is not None:
        rows = rows.where(allowed)
    chosen = rows.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    sample = (docs.select("doc_id", "text").where("text is not null")
              .join(F.broadcast(chosen), "doc_id").select("toxic", "text").persist())
    lexicon = Lexicon(*_terms(sample))
    near = _near_words(sample, lexicon)
    # Weights are fitted as if each clean text were new: words that only it holds are not known.
    often = frozenset(w for w, texts in near.items() if texts > 1)
    lexicon = Lexicon(lexicon.words, lexicon.stems, usual=often, firm=_firm(lexicon, near))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exact, fuzzy = zip(*(lexicon.evidence(t.as_py()) for t in batch.column(1))) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_pydict({"toxic": batch.column(0).cast(pa.int32()), "exact": pa.array(exact, pa.float64()),
                                              "fuzzy": pa.array(fuzzy, pa.float64())})

    got = in_batches(sample, measured, "toxic int, exact double, fuzzy double").toPandas()
    sample.unpersist()
    lexicon = Lexicon(lexicon.words, lexicon.stems, usual=frozenset(near), firm=lexicon.firm)
    if got["toxic"].nunique() > 1:
        lexicon.weights = _fitted(got[["exact", "fuzzy"]].to_numpy(), got["toxic"].to_numpy(float))
    return lexicon


def score_documents(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The rows of ``docs`` with a ``score`` from 0 to 1 for each whole text.

    Null and empty texts get the lexicon's least score; a column ``score`` of the input is
    replaced; an empty table stays empty.
    """
    terms = lexicon.words, lexicon.stems, lexicon.weights, lexicon.usual, lexicon.firm
    docs = docs.drop("score")
    names = docs.columns
    at = names.index("text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Lexicon(*terms)
        for batch in batches:
            scores = pa.array([own.score(t.as_py()) for t in batch.column(at)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*names, "score"])

    schema = docs.select("*", F.lit(0.0).alias("score")).schema
    return in_batches(docs, scored, schema)
