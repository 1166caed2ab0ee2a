"""Operators whose work per task or per row must stay bounded whatever the values are."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablecraft.functions import rowwise
from tablecraft.operators import aggregate, explore, timeseries
from tablecraft.plans import readings as rd


def test_grid_with_one_stray_year(spark):
    stamps = [dt.datetime(1, 1, 1, 5), dt.datetime(2012, 1, 1, 7)]
    df = spark.createDataFrame([("a", t) for t in stamps], "k string, t timestamp_ntz")
    grid = timeseries.time_grid(df, "t", ["k"])
    hours = int((stamps[1] - stamps[0]).total_seconds()) // 3600 + 1
    row = grid.agg(F.count("*"), F.count_if("observed"), F.count_distinct("slot")).first()
    assert tuple(row) == (hours, 2, hours)


def test_grid_of_short_series_with_wide_steps(spark):
    start = dt.datetime(2012, 1, 1, 5)
    df = spark.createDataFrame([("a", start), ("a", start + dt.timedelta(hours=90)), ("b", start)], "k string, t timestamp_ntz")
    got = {(r.k, r.slot): r.observed for r in timeseries.time_grid(df, "t", ["k"], step_hours=3).collect()}
    assert got == {("a", start + dt.timedelta(hours=3 * i)): i in (0, 30) for i in range(31)} | {("b", start): True}


def test_density_leaves_out_nothing_that_counts(spark):
    x = np.concatenate([np.random.default_rng(1).normal(size=2000), [60.0]])
    df = spark.createDataFrame([(float(v),) for v in x], "x double")
    got = sorted(explore.kernel_density(df, "x", 50).collect())
    h = x.std(ddof=1) * len(x) ** -0.2
    assert [r.point_no for r in got] == list(range(50))
    for row in got:
        full = np.exp(-(((row.x - x) / h) ** 2) / 2).sum() / (len(x) * h * math.sqrt(2 * math.pi))
        assert row.density == pytest.approx(full, rel=1e-9, abs=1e-15)


def test_bootstrap_draws_for_a_bounded_number_of_values(spark, monkeypatch):
    make = explore._replicate_sums

    def recording(*args):
        draw = make(*args)

        def run(frame):
            assert len(frame) < 150
            return draw(frame)

        return run

    monkeypatch.setattr(explore, "_replicate_sums", recording)
    df = spark.range(1000).select(F.lit("all").alias("k"), F.col("id").cast("double").alias("v"))
    row = explore.bootstrap_interval(df, "k", "v", replicates=100, chunk_values=100).first()
    assert row.n == 1000 and row.lower < row["mean"] < row.upper


def test_distinct_counts_copy_no_rows(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (None, "b"), (2, "b")], "k int, t string")
    out = aggregate.count_distinct_each(df, {"n_k": "k", "n_t": "t", "n_both": ["k", "t"]})
    assert out.first().asDict() == {"n_rows": 4, "n_k": 2, "n_t": 2, "n_both": 2}
    assert "Expand" not in out._jdf.queryExecution().toString()


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_pure_function_is_called_once_per_combination(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(rowwise, "BROADCAST_ROWS", broadcast_rows)
    calls = spark.sparkContext.accumulator(0)

    def label(a, b):
        calls.add(1)
        return f"{a and int(a)}-{b}"

    rows = [(i % 3 or None, "xy"[i % 2], i) for i in range(300)]
    df = spark.createDataFrame(rows, "a int, b string, i int").repartition(4)
    got = rowwise.apply_rows_once(df, label, ["a", "b"], "string", "label").collect()
    assert len(got) == 300
    assert all(r.label == f"{r.a}-{r.b}" for r in got)
    assert calls.value == 6


def test_more_readings_are_dealt_out_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(rd, "ROWS_PER_TASK", 100)
    raw = spark.range(3000).selectExpr("id AS reading_id", "int(id % 7) AS count")
    sizes = rd.unique_readings(raw.unionByName(raw)).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 3000
    assert max(r["count"] for r in sizes) < 100


def test_a_large_month_is_sorted_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(rd, "ROWS_PER_TASK", 100)
    raw = spark.range(3000).selectExpr("id AS reading_id", "1 AS month")
    sizes = rd.unique_by_month(raw.unionByName(raw), ["month"]).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 3000
    assert max(r["count"] for r in sizes) < 100
