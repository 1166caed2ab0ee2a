"""Positions, quantiles and fits that read the rows without sorting or repeating them, against plain NumPy work."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablecraft.models import moments, regression
from tablecraft.operators import aggregate, explore, ordering


@pytest.fixture(scope="module")
def staff(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice([None, *range(30)]), rng.choice(["", "b", "é", None])) for i in range(3000)]
    return spark.createDataFrame(rows, "id long, pay int, town string").repartition(4).cache()


@pytest.mark.parametrize("order", [["id"], [("pay", False), "id"], ["pay", ("town", False), ("id", False)]])
def test_rows_at_matches_full_numbering(staff, order, monkeypatch):
    monkeypatch.setattr(ordering, "SAMPLED_KEYS", 200)
    everything = {tuple(r) for r in ordering.number_rows(staff, order).collect()}
    wanted = [(0, 1), (990, 1010), (2999, 3005)]
    got = ordering.rows_at(staff, order, wanted, sorted_rows=40).collect()
    assert {tuple(r) for r in got} == {r for r in everything if any(a <= r[-1] < b for a, b in wanted)}
    many = [(i * 100, i * 100 + 1) for i in range(30)]
    assert ordering.rows_at(staff, order, many, sorted_rows=40).count() == 30


def test_only_rows_near_the_positions_are_sorted(staff, monkeypatch):
    monkeypatch.setattr(ordering, "SAMPLED_KEYS", 1000)
    numbered = []
    number_rows = ordering.number_rows
    monkeypatch.setattr(ordering, "number_rows", lambda df, *a, **k: numbered.append(df.count()) or number_rows(df, *a, **k))
    assert ordering.rows_at(staff, ["id"], [(1500, 1501)], sorted_rows=100).first().id == 1500
    assert numbered[0] < 500


def test_rows_at_with_one_sort_key_for_all(spark):
    same = spark.range(500).select(F.lit(7).alias("k"), "id")
    assert ordering.rows_at(same, ["k"], [(100, 110)], sorted_rows=10).count() == 10
    assert ordering.rows_at(same.limit(0), ["k"], [(0, 5)]).count() == 0


def test_quantiles_count_few_values_one_by_one(spark):
    rng = np.random.default_rng(4)
    groups = {"even": rng.random(20_000), "ties": rng.integers(0, 3, 5_000) * 1.5, "one": np.array([4.0]), None: rng.exponential(9, 300)}
    df = spark.createDataFrame([(g, float(x)) for g, xs in groups.items() for x in xs] + [("none", None)], "g string, x double")
    probs = {"low": 0.0, "q1": 0.25, "q9": 0.9, "high": 1.0}
    for row in aggregate.exact_quantiles(df.repartition(5), "g", "x", probs).collect():
        assert row[2:] == pytest.approx(np.quantile(groups[row.g], list(probs.values())), abs=1e-12)
    near = aggregate.frequencies_near_quantiles(df, "g", "x", [0.5]).where("g = 'even'")
    assert near.agg(F.sum("_c")).first()[0] == 20_000
    assert near.count() < 300


def test_quantiles_of_groups_of_any_size(spark):
    rng = np.random.default_rng(6)
    groups = {n: rng.normal(size=n) for n in [*range(1, 60), 100, 500, 1999, 2001, 5003]}
    df = spark.createDataFrame([(n, float(x)) for n, xs in groups.items() for x in xs], "n int, x double").cache()
    probs = {"a": 0.025, "b": 0.5, "c": 0.975}
    for row in aggregate.exact_quantiles(df, "n", "x", probs, None).collect():
        assert row[1:] == pytest.approx(np.quantile(groups[row.n], list(probs.values())), abs=1e-12)
    for n in (1, 40, 1999, 5003):
        row = aggregate.exact_quantiles(df.where(F.col("n") == n), None, "x", probs, None).first()
        assert tuple(row) == pytest.approx(np.quantile(groups[n], list(probs.values())), abs=1e-12)


def test_correlations_use_rows_with_both_values(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 4)) + [0, 2011, 5, 0]
    x[:, 2] += x[:, 0]
    x[:, 3] = 0.1
    x[rng.random(x.shape) < 0.2] = np.nan
    rows = [[None if np.isnan(v) else float(v) for v in row] for row in x]
    df = spark.createDataFrame(rows, "a double, b double, c double, same double").repartition(3)
    for row in explore.correlation_matrix(df, df.columns).collect():
        i, j = df.columns.index(row.col_a), df.columns.index(row.col_b)
        both = x[~np.isnan(x[:, [i, j]]).any(1)]
        expected = None if "same" in (row.col_a, row.col_b) else pytest.approx(np.corrcoef(both[:, i], both[:, j])[0, 1])
        assert row.r == expected


def test_fits_per_group_and_of_changed_columns_from_one_pass(spark, monkeypatch):
    monkeypatch.setattr(moments, "HELD_GROUPS", 1)
    rng = np.random.default_rng(8)
    x = rng.normal(size=(300, 3))
    group = rng.integers(0, 3, 300)
    y = x @ [1.0, -2.0, 0.5] * (group + 1) + 4
    rows = [(None if g == 2 else int(g), *map(float, r), float(t)) for g, r, t in zip(group, x, y, strict=True)]
    df = spark.createDataFrame(rows, "g int, a double, b double, c double, y double").repartition(4)
    cols = ["a", "b", "c", "y"]
    partial = moments.partial_moments(df, cols, by="g")
    for row in regression.fit_by_group(partial, cols, cols[:3], "y", "g").collect():
        times = 3 if row.g is None else row.g + 1
        assert [row.intercept, *row.coefficients] == pytest.approx([4, times, -2 * times, times / 2])
    whole = moments.merged_moments(partial, cols)
    data = np.column_stack([x, y])
    assert whole.n == 300
    assert whole.m2 == pytest.approx((data - data.mean(0)).T @ (data - data.mean(0)))
    changed = data.copy()
    changed[:, 1] = 3 + 2 * data[:, 0] - data[:, 2]
    mapped = whole.mapped("b", 3.0, {"a": 2.0, "c": -1.0})
    assert mapped.mean == pytest.approx(changed.mean(0))
    assert mapped.m2 == pytest.approx((changed - changed.mean(0)).T @ (changed - changed.mean(0)))
    subset = regression.fit_from_moments(whole, ["a"], "y").terms()
    assert [b for _, b in subset] == pytest.approx(np.polyfit(x[:, 0], y, 1)[::-1])
