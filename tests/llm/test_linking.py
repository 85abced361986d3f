"""Similar groups in crowded buckets against a comparison of all pairs, on made-up sets."""

from __future__ import annotations

import random

from lapstream.llm import linking


def edited_copies(seed: int, copies: int) -> list[set[int]]:
    """Copies of a few sets with items replaced, dropped and added, some edits shared by many of them."""
    draw = random.Random(seed)
    fresh = iter(range(1, 10**9))
    new = lambda: next(fresh) * 0x9E3779B97F4A7C15 % 2**63
    originals = [{new() for _ in range(size)} for size in (60, 60, 7)]
    edits = [({new() for _ in range(5)}, draw.sample(sorted(originals[0]), 5)) for _ in range(6)]
    sets = []
    for i in range(copies):
        own = set(originals[i % 10 // 6 + i % 10 // 9])
        for added, removed in draw.sample(edits, draw.randrange(4)) if i % 10 < 6 else []:
            own = own - set(removed) | added
        for item in draw.sample(sorted(own), draw.randrange(min(12, len(own)))):
            own.remove(item)
            if draw.random() < 0.5:
                own.add(new())
        sets.append(own)
    return sets


def test_no_link_is_lost_in_a_crowded_bucket(spark, monkeypatch):
    monkeypatch.setattr(linking, "FEW", 5)  # so that buckets of shared edits are crowded too
    sets = edited_copies(1, 150)
    smallest = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if len(sets[a] & sets[b]) * 100 >= len(sets[a] | sets[b]) * 85:
                low, high = sorted((smallest[a], smallest[b]))
                smallest = [low if x == high else x for x in smallest]
    items = spark.createDataFrame([(i, list(s)) for i, s in enumerate(sets)], "id long, items array<long>")
    buckets = items.selectExpr("id", "explode(array(1L, 2L, 3L + id % 5)) bucket")
    found = linking.similar_groups(buckets, lambda ids: items.join(ids, "id", "left_semi"), 85).collect()
    got = {r.node: r.component for r in found}
    assert len(set(smallest)) > 20 and [got.get(i, i) for i in range(len(sets))] == smallest
