"""Similar films against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from cinemetric.operators.similarity import most_similar


def all_pairs(films: dict[int, set], k: int, least: float) -> list[tuple]:
    out = []
    for a, x in films.items():
        near = [(-len(x & y) / len(x | y), b, len(x & y)) for b, y in films.items() if a != b and x & y]
        out += [(a, rank, b, shared, -s) for rank, (s, b, shared) in enumerate(
            sorted(n for n in near if -n[0] >= least)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("least", [0.2, 1 / 3, 0.5, 0.75, 1.0])
def test_any_similarity_matches_all_pairs(spark, least):
    rnd = random.Random(int(least * 10))
    # Few items, some on most rows: many ties, equal sets and subsets.
    rows = {i: {c for c in "abcdefghij" if rnd.random() < 0.9 / (1 + "abcdefghij".index(c) / 2)} for i in range(150)}
    table = spark.createDataFrame([(i, sorted(s) + sorted(s)[:1]) for i, s in rows.items()],
                                  "id long, items array<string>")
    got = sorted(map(tuple, most_similar(table, 4, least).collect()))
    assert got == all_pairs({i: s for i, s in rows.items() if s}, 4, least)


@pytest.mark.parametrize("least", [0.25, 0.5, 0.8])
def test_short_and_long_sets_match_all_pairs(spark, least):
    rnd = random.Random(7)
    items = [f"item {i}" for i in range(60)]
    whole = [set(rnd.sample(items, n)) for n in (5, 8, 9, 12, 20, 31, 45)]
    # Sets that lack some items of a larger one and have a few others.
    rows = {i: {x for x in rnd.choice(whole) if rnd.random() < 0.8} | set(rnd.sample(items, rnd.randrange(3)))
            for i in range(250)}
    table = spark.createDataFrame([(i, sorted(s)) for i, s in rows.items()], "id long, items array<string>")
    got = sorted(map(tuple, most_similar(table, 5, least).collect()))
    assert got == all_pairs({i: s for i, s in rows.items() if s}, 5, least)


def test_many_similar_sets_keep_only_the_best(spark):
    # All pairs of these 30,000 sets are similar; listing them would take 900 million rows.
    rows = spark.range(30_000).selectExpr("id", "array('a', 'b', 'c', concat('own ', id)) AS items")
    got = most_similar(rows, 3).groupBy("rank", "similar_id", "similarity").count().collect()
    assert {r["similar_id"] for r in got} == {0, 1, 2, 3} and {r["similarity"] for r in got} == {0.6}
    assert sum(r["count"] for r in got) == 90_000


def test_an_item_on_every_row_brings_no_pairs_together(spark):
    rows = spark.createDataFrame([(i, ["everywhere", f"own {i}", f"only {i}"]) for i in range(3000)],
                                 "id long, items array<string>")
    assert most_similar(rows).count() == 0


def test_no_rows(spark):
    assert most_similar(spark.createDataFrame([(1, None), (2, [])], "id long, items array<string>")).count() == 0
