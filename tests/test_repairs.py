"""Corrections of single months, ordered counts, constant columns and positions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablecraft.operators.aggregate import value_counts
from tablecraft.operators.explore import kernel_density
from tablecraft.operators.ordering import slice_rows
from tablecraft.plans import readings as rd
from tablecraft.session import new_run_dir
from tablecraft.sources.tables import corrections, readings


@pytest.mark.parametrize("batches", [0, 1, 2])
def test_corrections_of_one_late_month(spark, tiny_dir, batches):
    out = new_run_dir(spark, "test-corrections")
    path, _ = rd.publish_readings(readings(spark, tiny_dir), f"{out}/readings")
    late = [r.reading_id for r in rd.read_clean(spark, path).where("year = 2012 AND month = 11").orderBy("reading_id").limit(2).collect()]
    template = corrections(spark, tiny_dir)
    for i in range(max(batches, 1)):
        one = template.limit(1 if batches else 0).withColumns(
            {"correction_id": F.lit(i + 1).cast("long"), "reading_id": F.lit(late[i]).cast("long"),
             "casual": F.lit(1), "registered": F.lit(2), "count": F.lit(3)}
        )
        rd.apply_corrections(spark, path, one, f"{out}/work-{i}")
    rows = rd.read_corrected(spark, path).where("correction_id IS NOT NULL").select("reading_id", "correction_id").collect()
    assert sorted(map(tuple, rows)) == [(late[i], i + 1) for i in range(batches)]


def test_value_counts_come_most_frequent_first(spark):
    df = spark.createDataFrame([("a",), ("b",), ("b",), ("c",), (None,)], "v string")
    assert [tuple(r) for r in value_counts(df, "v").collect()] == [("b", 2), ("a", 1), ("c", 1)]


def test_density_of_a_constant_column_is_null(spark):
    rows = kernel_density(spark.range(5).select(F.lit(2.0).alias("t")), "t", 3).collect()
    assert [r.density for r in rows] == [None] * 3


def test_slice_positions_are_long_at_any_depth(spark):
    df = spark.range(20)
    for stop in (5, 200_000):
        out = slice_rows(df, ["id"], 2, stop)
        assert dict(out.dtypes)["position"] == "bigint" and out.count() == min(stop, 20) - 2
