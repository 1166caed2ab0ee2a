"""Streaming ingest and hourly totals against the batch jobs, across a restart.

The readings below are made up for the test: a few counters, copies that
arrive in later files, unparseable hours and totals that do not add up.
"""

from __future__ import annotations

import datetime as dt
import re
import tempfile

from pyspark.sql import functions as F

from tablecraft.plans.readings import unique_by_month, valid_readings
from tablecraft.sources.tables import READINGS_SCHEMA
from tablecraft.streaming import ingest
from tests.test_plans import plan_text


def _row(rid, hour_text, count=5, casual=2, registered=3, loaded_day=1, station=1):
    return (
        rid, station, 1, hour_text, 1, 0, 1, 1, 10.0, 12.0, 50, 0.0, casual, registered, count,
        dt.datetime(2011, 1, loaded_day, 12, 0, 0),
    )


FILES = [
    [_row(1, "2011-01-01 00:00:00"), _row(2, " 2011-01-01 01:00:00 "), _row(3, "NaT")],
    [_row(4, "2011-01-01 00:00:00", station=2), _row(5, "2011-02-03 05:00:00", count=9)],
    # after the restart: late-landing copies of reading 1 and of a reject, new readings
    [_row(1, "2011-01-01 00:00:00"), _row(3, "NaT"), _row(6, "2011-02-03 05:00:00")],
    [_row(7, "", count=None), _row(8, "2011-01-01 01:00:00", count=None, casual=1, registered=1)],
]


def _land(spark, landing, files):
    for i, rows in files:
        spark.createDataFrame(rows, READINGS_SCHEMA).coalesce(1).write.parquet(f"{landing}/batch={i:03d}")


def _all_rows(spark):
    return spark.createDataFrame([r for f in FILES for r in f], READINGS_SCHEMA)


def test_incremental_load_equals_batch_across_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing = f"{root}/landing"
    clean, quarantine, ckpt = f"{root}/clean", f"{root}/quarantine", f"{root}/ckpt"
    _land(spark, landing, list(enumerate(FILES[:2])))
    ingest.start_incremental_load(ingest.readings_stream(spark, landing), clean, quarantine, ckpt).awaitTermination()
    _land(spark, landing, list(enumerate(FILES))[2:])
    ingest.start_incremental_load(ingest.readings_stream(spark, landing), clean, quarantine, ckpt).awaitTermination()
    got = ingest.read_loaded(spark, clean)
    want = valid_readings(_all_rows(spark))
    assert got.count() == got.select("reading_id").distinct().count()
    assert sorted(got.collect()) == sorted(want.collect())
    rejects = spark.read.parquet(quarantine)
    assert sorted(r.reading_id for r in rejects.collect()) == [3, 5, 7, 8]


def test_hourly_totals_count_each_reading_once(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, state, ckpt = f"{root}/landing", f"{root}/state", f"{root}/ckpt"
    _land(spark, landing, list(enumerate(FILES[:2])))
    ingest.start_hourly_totals(ingest.readings_stream(spark, landing), state, ckpt).awaitTermination()
    _land(spark, landing, list(enumerate(FILES))[2:])
    ingest.start_hourly_totals(ingest.readings_stream(spark, landing), state, ckpt).awaitTermination()
    got = {r.hour_start: (r.n_readings, r.total_count) for r in ingest.hourly_totals(spark, state).collect()}
    assert got == {
        dt.datetime(2011, 1, 1, 0): (2, 10),
        dt.datetime(2011, 1, 1, 1): (2, 5),
        dt.datetime(2011, 2, 3, 5): (2, 14),
    }


def test_replayed_batch_does_not_double_count(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    state = f"{root}/state"
    batch = _all_rows(spark)
    ingest.totals_batch(batch, 0, state)
    ingest.totals_batch(batch, 0, state)
    ingest.totals_batch(batch, 1, state)
    total = ingest.hourly_totals(spark, state).agg(F.sum("n_readings")).first()[0]
    assert total == 6


def test_whole_readings_are_not_shuffled_to_find_published_ones(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="stream-test-")
    plans = []

    def recording(rows, months):
        plans.append(plan_text(rows).split("\n\n")[0])
        return unique_by_month(rows, months)

    monkeypatch.setattr(ingest, "unique_by_month", recording)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Smaller than the published table, larger than the ids that come again.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    try:
        for i, rows in enumerate((FILES[0], FILES[2])):
            spark.createDataFrame(rows, READINGS_SCHEMA).write.parquet(f"{root}/landed-{i}")
            ingest.load_batch(spark.read.parquet(f"{root}/landed-{i}"), f"{root}/clean", f"{root}/quarantine")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    own = plans[1].split("InMemoryRelation")[0]
    assert "BroadcastHashJoin LeftAnti" in own and not re.search("(?<!Broadcast)Exchange", own)
    assert sorted(r.reading_id for r in ingest.read_loaded(spark, f"{root}/clean").collect()) == [1, 2, 6]
