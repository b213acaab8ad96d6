"""Groups of similar word n-gram sets, and the contraction of links into groups."""

from __future__ import annotations

import random

import pytest

from quire.llm import components, jaccard_groups


def _grams(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def _brute_force(rows):
    """Every two texts compared: (set size, smallest id of the group) by id."""
    sets, first = {i: _grams(t) for i, t in rows}, {i: i for i, _ in rows}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= 85 * len(a | b):
                old, new = max(first[i], first[j]), min(first[i], first[j])
                first = {k: new if v == old else v for k, v in first.items()}
    return {i: (len(sets[i]), first[i]) for i in sets}


def _changed(words, rng, times):
    words = list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


@pytest.mark.parametrize("node_size", [4096, 8])
def test_groups_equal_all_pairs(spark, node_size):
    rng = random.Random(5)
    rows, ids = [(0, None), (1, "  "), (2, "one two"), (3, "One TWO"), (4, "one two three")], iter(range(5, 10**6))
    for length in (6, 9, 30, 31, 120, 400, 2500):
        base = [f"w{rng.randrange(3000)}" for _ in range(length)]
        # Copies on both sides of the limit, each changed further than the one before.
        for step in range(12):
            rows.append((next(ids), " ".join(base)))
            rows.append((next(ids), " ".join(_changed(base, rng, 1 + length * step // 250))))
            base = _changed(base, rng, 1)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = jaccard_groups.similar_groups(docs, node_size=node_size).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _brute_force(rows)


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds, stored = [], components.stored
    monkeypatch.setattr(components, "stored", lambda df: rounds.append(df) or stored(df))
    chain = spark.createDataFrame([(i + 1, i) for i in range(500)], "a long, b long")
    roots = components.contract(chain).collect()
    assert len(roots) == 501 and len({r["root"] for r in roots}) == 1
    # Each round stores the steps, the links and the roots.
    assert len(rounds) < 3 * 20


def test_a_star_takes_two_rounds(spark, monkeypatch):
    rounds, stored = [], components.stored
    monkeypatch.setattr(components, "stored", lambda df: rounds.append(df) or stored(df))
    star = spark.createDataFrame([(i, 100) for i in range(1000) if i != 100], "a long, b long")
    assert len({r["root"] for r in components.contract(star).collect()}) == 1
    assert len(rounds) <= 1 + 3 * 2
