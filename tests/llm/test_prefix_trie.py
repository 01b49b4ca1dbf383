"""The trie of shared openings against one built from a dictionary."""

import hashlib
import random

import pytest

from icucohort.llm import prefix_trie as T

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth string, size int"


def plain_trie(conversations):
    """Members of every opening, from a dictionary of all of them."""
    turns = {}
    for i, (c, ts) in enumerate(conversations):
        if c is not None:
            turns[i] = c, tuple((r or "", t or "") for r, t in ts or ())
    members = {}
    for i, (c, ts) in turns.items():
        for d in range(len(ts) + 1):
            members.setdefault(ts[:d], []).append(i)
    words = lambda node: len(node[-1][1].split()) if node else 0
    rows = []
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = sorted(turns[i][0] for i in own if turns[i][1] == node)
        least = lambda n: min(turns[i][0] for i in members[n])
        rows.append((least(node), len(node), least(node[:-1]) if node else None, len(own),
                     sum(len(n) == len(node) + 1 for n in below),
                     sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in below) for n in below),
                     sum((len(members[n]) - 1) * words(n) for n in below),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("block", [1, 7, 200_000])
def test_trie_equals_a_dictionary(spark, monkeypatch, block):
    monkeypatch.setattr(T, "BLOCK_TURNS", block)
    rng = random.Random(3)
    rows = []
    for c in rng.sample(range(-50, 1000), 150):
        n = rng.choice([0, 1, 2, 3, 3, 4, 9])
        rows.append((c, [(rng.choice(["user", "user", None]), rng.choice(["a b c", "a b c", "d", "", None])) for _ in range(n)]))
    rows += [(2000 + i, [("user", "a b c"), ("bot", "same")]) for i in range(60)]  # many copies
    rows += [(5, None), (rows[0][0], rows[0][1]), (None, [("user", "left out")])]
    got = T.prefix_trie(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA))
    assert sorted(map(tuple, got.collect()), key=str) == plain_trie(rows)


def test_long_conversations_and_no_rows(spark):
    long_turns = [("user", "w " * 100_000)] * 3 + [("user", "x")] * 20_000
    df = spark.createDataFrame([(1, long_turns, "", 0), (2, long_turns[:-1], "", 0)], SCHEMA)
    got = T.prefix_trie(df)
    assert got.count() == 20_004
    assert got.where("depth = 0").first()["saved_tokens"] == 300_000 + 19_999
    assert T.prefix_trie(df.limit(0)).count() == 0
