"""Near duplicates and components against brute force on small tables."""

import random
import re

import pytest

from icucohort.llm.components import connected_components
from icucohort.llm.neardup import near_duplicates

from .conftest import ODD_TEXTS


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def brute_force(texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        k = min(5, len(words))
        sets[i] = {tuple(words[j:j + k]) for j in range(len(words) - k + 1)} if k else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    found = smallest_reachable(sets, links)
    return {i: (len(sets[i]), found[i], found[i] == i) for i in sets}


def test_chain_ring_and_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    nodes = {n for link in links for n in link if link[0] != link[1]}
    assert dict(map(tuple, got)) == smallest_reachable(nodes, [l for l in links if l[0] != l[1]]) and len(got) == len(nodes)


@pytest.mark.parametrize("seed", [1, 2])
def test_same_groups_as_comparing_all_pairs(spark, seed):
    rng = random.Random(seed)
    texts = dict(enumerate(ODD_TEXTS))
    for _ in range(12):  # chains of ever more changed copies, some around the threshold
        words = [rng.choice("alpha beta gamma delta eps zeta eta theta iota".split()) + str(rng.randrange(40)) for _ in range(rng.choice([3, 12, 60, 150]))]
        for _ in range(rng.choice([1, 2, 12])):
            texts[len(texts)] = " ".join(words).title() if rng.random() < 0.3 else "\t".join(words)
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = f"new{rng.randrange(1000)}"
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, n_shingles int")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs).collect()}
    assert got == brute_force(texts)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
