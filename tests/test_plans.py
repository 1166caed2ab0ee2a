"""Physical plans and stated laws of the reading jobs.

Plan checks read the formatted plan that ``DataFrame.explain`` prints.
"""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from tablecraft.plans import demand_model as dm
from tablecraft.plans import demand_stats as ds
from tablecraft.plans import readings as rd
from tablecraft.plans import staff as st
from tablecraft.plans import stations as sn
from tablecraft.sources.tables import corrections, readings
from tests.conftest import data_root


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


ROW_JOBS = [
    (rd.demand_features, "demand_features"),
    (rd.demand_invariant_breaks, "demand_invariant_breaks"),
    (ds.hourly_profile_by_day_type, "hourly_profile_by_day_type"),
    (ds.demand_forward_fill_humidity, "demand_forward_fill_humidity"),
    (ds.demand_count_quantiles, "demand_count_quantiles"),
    (ds.demand_box_stats, "demand_box_stats"),
    (ds.demand_correlation_matrix, "demand_correlation_matrix"),
    (st.emp_above_dept_avg, "emp_above_dept_avg"),
    (st.emp_job_mode, "emp_job_mode"),
]


@pytest.mark.parametrize("job,name", ROW_JOBS, ids=[n for _, n in ROW_JOBS])
def test_no_row_at_a_time_python(spark, tiny_dir, job, name):
    plan = plan_text(job(spark, tiny_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, tiny_dir):
    plan = plan_text(rd.demand_invariant_breaks(spark, tiny_dir))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("temp" not in s and "datetime" not in s for s in schemas)


def test_duplicates_are_combined_before_the_shuffle(spark, tiny_dir):
    u = rd.unique_readings(readings(spark, tiny_dir), ["count"])
    tree = plan_text(u.groupBy("count").count()).split("\n\n")[0]
    # Copies are gone before the shuffle of what follows. They meet by reading id: the scan
    # feeds that exchange directly, so no hash table holds all rows of a file piece.
    steps = re.findall(r"HashAggregate|Exchange|Scan", tree)
    assert steps == ["HashAggregate", "Exchange", "HashAggregate", "HashAggregate", "HashAggregate", "Exchange", "Scan"]


def test_readings_meet_their_seasons_fit_where_they_are(spark, tiny_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As for a large table, whose estimated size keeps Spark from sending a side of the join to every task by itself.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(dm.demand_windspeed_by_season(spark, tiny_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_cells_of_alike_readings_are_dealt_out_once_over_more_tasks(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(rd, "ROWS_PER_TASK", 100)
    tasks = rd.tasks_for(readings(spark, tiny_dir), 1)
    plan = plan_text(sn.weather_rental_loss(spark, tiny_dir))
    dealt = re.findall(r"hashpartitioning\((\w+)#.*, (\d+)\)", plan)
    assert [int(n) for first, n in dealt if first != "weather"] == [tasks] and tasks > 50


def test_filled_humidity_window_is_partitioned_by_series(spark, tiny_dir):
    plan = plan_text(ds.demand_forward_fill_humidity(spark, tiny_dir))
    window_lines = [line for line in plan.splitlines() if "windowspecdefinition" in line]
    assert window_lines and all("station_id" in line for line in window_lines)


def test_a_group_meets_its_quantile_limits_in_several_tasks(spark):
    from tablecraft.operators.aggregate import frequencies_near_quantiles

    df = spark.range(0, 9001, numPartitions=4).selectExpr("'all' AS k", "double(id) AS v")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = frequencies_near_quantiles(df, "k", "v", [0.5])
        assert any("hashpartitioning" in line and "_task" in line for line in plan_text(found).splitlines())
        assert found.agg({"_c": "sum"}).first()[0] == 9001
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_hot_reading_copies_collapse(spark):
    import datetime as dt

    from tablecraft.sources.tables import READINGS_SCHEMA

    # Made-up readings: one reading delivered 5,000 times beside 50 others.
    base = (7, 7, 1, "2011-01-01 00:00:00", 1, 0, 1, 1, 10.0, 12.0, 50, 0.0, 2, 3, 5, dt.datetime(2011, 1, 2))
    rows = [base] * 5000 + [(i, *base[1:]) for i in range(100, 150)]
    raw = spark.createDataFrame(rows, READINGS_SCHEMA).repartition(9)
    out = rd.unique_readings(raw)
    assert out.count() == 51 and out.select("reading_id").distinct().count() == 51


def test_ingest_twice_gives_the_same_table(spark, small_dir):
    a = rd.demand_ingest(spark, small_dir)
    b = rd.demand_ingest(spark, small_dir)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_applying_corrections_again_changes_nothing(spark, small_dir):
    from tablecraft.session import new_run_dir

    out = new_run_dir(spark, "corrections-twice")
    clean_path, _ = rd.publish_readings(readings(spark, small_dir), f"{out}/readings")
    corr = corrections(spark, small_dir)
    rd.apply_corrections(spark, clean_path, corr, f"{out}/first")
    once = rd.read_clean(spark, clean_path).select("reading_id", "casual", "registered", "count", "correction_id")
    once_rows = sorted(once.collect())
    assert any(r.correction_id is not None for r in once_rows)
    rd.apply_corrections(spark, clean_path, corr, f"{out}/second")
    twice = rd.read_clean(spark, clean_path).select("reading_id", "casual", "registered", "count", "correction_id")
    assert sorted(twice.collect()) == once_rows


def test_rejects_and_clean_partition_the_readings(spark):
    data_dir = os.path.join(data_root(), "odd")
    clean = rd.demand_ingest(spark, data_dir).select("reading_id")
    rejected = rd.demand_rejects(spark, data_dir).select("reading_id")
    all_ids = readings(spark, data_dir).select("reading_id").distinct()
    assert clean.join(rejected, "reading_id").count() == 0
    assert clean.count() + rejected.count() == all_ids.count()


def test_one_shuffle_drops_copies_and_fills_the_months(spark, tiny_dir):
    raw = rd.validate(readings(spark, tiny_dir)).selectExpr("*", "month(rdate) AS month")
    once = rd.unique_by_month(raw.unionByName(raw), ["month"])
    assert re.findall(r"Exchange|Aggregate", plan_text(once).split("\n\n")[0]) == ["Exchange"]
    assert once.count() == raw.distinct().count() and once.exceptAll(raw.distinct()).count() == 0
