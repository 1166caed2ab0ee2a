"""Totals below each node against following every link by hand."""

from __future__ import annotations

import random

import pytest

from tablecraft.operators.hierarchy import totals_below


def by_hand(rows):
    parent = {i: p for i, p, _ in rows if p is not None and p != i and any(p == j for j, _, _ in rows)}
    pay = {i: v for i, _, v in rows}
    below = {}
    for i in pay:
        at, steps = i, 0
        while at in parent and (parent[at] not in (i,)) and steps < len(rows):
            at, steps = parent[at], steps + 1
            below.setdefault(at, {}).setdefault(i, steps)
    out = set()
    for i, team in below.items():
        values = [pay[j] for j in team if pay[j] is not None]
        direct = sum(p == i for p in parent.values())
        out.add((i, direct, len(team), sum(values) if values else None, max(team.values())))
    return out


CHAIN = [(i, i + 1, 10) for i in range(70)] + [(70, None, None)]
CIRCLE = [(1, 2, 5), (2, 3, None), (3, 4, 7), (4, 1, 1), (10, 3, 100), (11, 10, None), (12, 11, 3), (13, 1, 9)]
ODD = [(1, 1, 5), (2, 99, 5), (3, None, None), (4, 3, None), (5, 4, None), (6, 7, 1), (7, 6, 2), (8, 1, 4)]


@pytest.mark.parametrize("seed", ["chain", "circle", "odd", 1, 2, 3])
def test_totals_match_following_links(spark, seed):
    rows = {"chain": CHAIN, "circle": CIRCLE, "odd": ODD}.get(seed)
    if rows is None:
        rng = random.Random(seed)
        rows = [(i, rng.choice([None, *range(45)]), rng.choice([None, i])) for i in range(40)]
    df = spark.createDataFrame(rows, "id long, boss long, pay int")
    got = {tuple(r) for r in totals_below(df, "id", "boss", "pay").collect()}
    assert got == by_hand(rows)


def test_no_links(spark):
    df = spark.createDataFrame([(1, None, 5)], "id long, boss long, pay int")
    assert totals_below(df, "id", "boss", "pay").count() == 0
    assert totals_below(df.limit(0), "id", "boss", "pay").count() == 0
