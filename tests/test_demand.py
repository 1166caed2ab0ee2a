"""Demand jobs against the same questions asked of DuckDB."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablecraft.plans import demand_stats as ds
from tablecraft.plans import readings as rd
from tablecraft.sources.tables import readings
from tests.conftest import data_root
from tests.oracle import assert_same

JOBS = [
    (rd, "demand_ingest", rd.DEMAND_INGEST_SQL),
    (rd, "demand_rejects", rd.DEMAND_REJECTS_SQL),
    (rd, "demand_features", rd.DEMAND_FEATURES_SQL),
    (rd, "demand_apply_corrections", rd.DEMAND_APPLY_CORRECTIONS_SQL),
    (rd, "demand_all_readings", rd.DEMAND_ALL_READINGS_SQL),
    (rd, "demand_melt_measures", rd.DEMAND_MELT_MEASURES_SQL),
    (rd, "weather_label_decode", rd.WEATHER_LABEL_DECODE_SQL),
    (rd, "demand_invariant_breaks", rd.DEMAND_INVARIANT_BREAKS_SQL),
    (rd, "demand_late_arrivals", rd.DEMAND_LATE_ARRIVALS_SQL),
    (ds, "hourly_profile_by_day_type", ds.HOURLY_PROFILE_BY_DAY_TYPE_SQL),
    (ds, "demand_forward_fill_humidity", ds.DEMAND_FORWARD_FILL_HUMIDITY_SQL),
    (ds, "demand_backward_fill_humidity", ds.DEMAND_BACKWARD_FILL_HUMIDITY_SQL),
    (ds, "demand_column_info", ds.DEMAND_COLUMN_INFO_SQL),
    (ds, "demand_describe_numeric", ds.DEMAND_DESCRIBE_NUMERIC_SQL),
    (ds, "demand_value_counts", ds.DEMAND_VALUE_COUNTS_SQL),
    (ds, "stations_in_arrival_order", ds.STATIONS_IN_ARRIVAL_ORDER_SQL),
    (ds, "demand_distinct_counts", ds.DEMAND_DISTINCT_COUNTS_SQL),
    (ds, "demand_column_bounds", ds.DEMAND_COLUMN_BOUNDS_SQL),
    (ds, "demand_count_quantiles", ds.DEMAND_COUNT_QUANTILES_SQL),
    (ds, "demand_time_gaps", ds.DEMAND_TIME_GAPS_SQL),
    (ds, "demand_missing_hours", ds.DEMAND_MISSING_HOURS_SQL),
    (ds, "demand_monthly_trend", ds.DEMAND_MONTHLY_TREND_SQL),
    (ds, "demand_histogram", ds.DEMAND_HISTOGRAM_SQL),
    (ds, "temp_kernel_density", ds.TEMP_KERNEL_DENSITY_SQL),
    (ds, "train_test_distribution", ds.TRAIN_TEST_DISTRIBUTION_SQL),
    (ds, "demand_mean_by_each", ds.DEMAND_MEAN_BY_EACH_SQL),
    (ds, "demand_series_by_weather", ds.DEMAND_SERIES_BY_WEATHER_SQL),
    (ds, "demand_mean_interval", ds.DEMAND_MEAN_INTERVAL_SQL),
    (ds, "demand_monthly_measures", ds.DEMAND_MONTHLY_MEASURES_SQL),
    (ds, "demand_facet_means", ds.DEMAND_FACET_MEANS_SQL),
    (ds, "demand_box_stats", ds.DEMAND_BOX_STATS_SQL),
    (ds, "demand_iqr_outliers", ds.DEMAND_IQR_OUTLIERS_SQL),
    (ds, "demand_correlation_matrix", ds.DEMAND_CORRELATION_MATRIX_SQL),
    (ds, "collinear_pairs", ds.COLLINEAR_PAIRS_SQL),
    (ds, "demand_scatter_density", ds.DEMAND_SCATTER_DENSITY_SQL),
    (ds, "district_rentals", ds.DISTRICT_RENTALS_SQL),
    (ds, "demand_day_type_rowwise", ds.DEMAND_DAY_TYPE_ROWWISE_SQL),
    (ds, "hourly_profile_by_season", ds.HOURLY_PROFILE_BY_SEASON_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name,sql", JOBS, ids=[j[1] for j in JOBS])
def test_job_matches_sql(spark, module, name, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(getattr(module, name)(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_station_approx_quantiles_within_rank_error(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = {r.station_id: r for r in ds.station_approx_quantiles(spark, data_dir).collect()}
    u = rd.unique_readings(readings(spark, data_dir), ["station_id", "count"]).where("count IS NOT NULL")
    counts = u.toPandas().groupby("station_id")["count"].apply(lambda s: sorted(s.tolist())).to_dict()
    assert got.keys() == counts.keys()
    for station, values in counts.items():
        row = got[station]
        n = len(values)
        assert row.n == n
        for p, v in ((0.5, row.approx_median), (0.9, row.approx_p90)):
            assert v in values
            # Ranks (1-based) that value v occupies in the sorted counts.
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = p * n
            assert min(abs(r - target) for r in (lo, hi)) <= 0.01 * n + 1 or lo <= target <= hi


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_active_counters_within_five_percent(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = {r.reading_date: r.approx_counters for r in ds.daily_active_counters_approx(spark, data_dir).collect()}
    exact = (
        readings(spark, data_dir)
        .select(rd.reading_hour().alias("h"), "station_id", "counter_no")
        .where("h IS NOT NULL")
        .groupBy(F.to_date("h").alias("d"))
        .agg(F.count_distinct("station_id", "counter_no").alias("n"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        assert abs(got[r.d] - r.n) <= 0.05 * r.n
