"""Spelling variants against a comparison of all pairs."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from icucohort.llm import spelling as S

from .conftest import ODD_TEXTS


def edits(word, letters):
    """All words one edit away, by trying every edit."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def plain_groups(counts, ratio=2):
    letters = set("".join(counts))
    form, rows = {}, []
    for w, n in counts.items():
        near = [v for v in edits(w, letters) if v in counts]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * n else None, len(near)
    for w, n in counts.items():
        root = w
        while form[root][0]:
            root = form[root][0]
        f = form[w][0]
        rows.append((w, f, root, n, form[w][1], counts[f] if f else None))
    return sorted(rows)


@pytest.mark.parametrize("group_words", [7, 4000])
def test_groups_equal_all_pairs(spark, monkeypatch, group_words):
    monkeypatch.setattr(S, "GROUP_WORDS", group_words)
    rng = random.Random(8)
    words = ["".join(rng.choice("abé") for _ in range(rng.choice([4, 5, 5, 6, 7, 8]))) for _ in range(3000)]
    words += ["x" * 3000] * 9 + ["x" * 2999] * 3 + ["x" * 1500 + "y" + "x" * 1499] * 4 + ["rareword"] * 2 + [None]
    rows = spark.createDataFrame([(w, "a", 1) for w in words], "word string, form string, n int")
    counts = {w: n for w, n in Counter(words).items() if w and n >= 3 and len(w) >= 5}
    assert len(counts) > 200
    assert sorted(map(tuple, S.spelling_groups(rows).collect())) == plain_groups(counts)


def test_search_gives_each_half(spark):
    words = ["color", "colour", "colours", "dolour", "colon", "colo"]
    found = S.neighbours(words, ["colour", "zzzzz"], np.array([3, 2]))
    assert [words[w] for w in found[1]] == ["dolour"]
    assert S.one_edit("colour", "color") and S.one_edit("ab", "b") and not S.one_edit("ab", "ba") and not S.one_edit("a", "a")


def test_odd_texts_and_no_rows(spark, odd_docs):
    runs = S.letter_runs(odd_docs)
    assert {r["word"] for r in runs.where("doc_id = 8").collect()} == {"naïve", "café"}
    assert runs.count() == sum(len(re.findall("[A-Za-zÀ-ÿ]+", t or "")) for t in ODD_TEXTS)
    assert S.spelling_groups(runs.limit(0)).count() == 0
    long_text = spark.createDataFrame([(i, "z" * (50_000 + i % 2)) for i in range(9)], "doc_id long, text string")
    assert [tuple(r)[3:] for r in S.spelling_groups(S.letter_runs(long_text)).orderBy("n").collect()] == [(4, 1, None), (5, 1, None)]
