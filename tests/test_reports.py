"""Jobs and operators checked against plain NumPy work on the same rows."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablecraft.functions.calendar import parse_timestamp
from tablecraft.operators import aggregate, explore
from tablecraft.plans import demand_model as dm
from tablecraft.plans import demand_stats as ds
from tablecraft.plans import readings as rd
from tablecraft.plans import register, stations
from tests.conftest import data_root
from tests.oracle import assert_same

JOBS = [
    (register, "emp_upsert_rows", register.EMP_UPSERT_ROWS_SQL),
    (register, "emp_concat_rows_as_text", register.EMP_CONCAT_ROWS_AS_TEXT_SQL),
    (register, "staff_directory", register.STAFF_DIRECTORY_SQL),
    (register, "payroll_by_manager", register.PAYROLL_BY_MANAGER_SQL),
    (register, "payroll_bridge", register.PAYROLL_BRIDGE_SQL),
    (register, "pay_grade_structure", register.PAY_GRADE_STRUCTURE_SQL),
    (stations, "weather_rental_loss", stations.WEATHER_RENTAL_LOSS_SQL),
    (stations, "station_coverage", stations.STATION_COVERAGE_SQL),
    (stations, "station_daily_restatement", stations.STATION_DAILY_RESTATEMENT_SQL),
    (ds, "demand_segment_profile", ds.DEMAND_SEGMENT_PROFILE_SQL),
    (ds, "demand_scatter_by_weather", ds.DEMAND_SCATTER_BY_WEATHER_SQL),
    (dm, "reduce_collinear_mean", dm.REDUCE_COLLINEAR_MEAN_SQL),
]


@pytest.mark.parametrize("module,name,sql", JOBS, ids=[j[1] for j in JOBS])
def test_job_matches_sql(spark, tiny_dir, module, name, sql):
    assert_same(getattr(module, name)(spark, tiny_dir), sql, tiny_dir)


@pytest.mark.parametrize("module,name", [j[:2] for j in JOBS], ids=[j[1] for j in JOBS])
def test_job_runs_on_missing_and_repeated_values(spark, module, name):
    assert getattr(module, name)(spark, os.path.join(data_root(), "odd")).count() > 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_payroll_movements_add_up(spark, folder):
    rows = register.payroll_bridge(spark, os.path.join(data_root(), folder)).collect()
    assert all(r.opening + r.joined + r.moved_in - r.moved_out + r.pay_change == r.closing for r in rows)


def _table(data_dir, name):
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def test_auto_histograms(spark, tiny_dir):
    got = ds.demand_auto_histograms(spark, tiny_dir).toPandas()
    raw = _table(tiny_dir, "hourly_demand").drop_duplicates("reading_id")
    for measure in ds.MEASURED:
        x = raw[measure].dropna().to_numpy(float)
        span, iqr = np.ptp(x), np.subtract(*np.percentile(x, [75, 25]))
        width = min(span / (np.log2(len(x)) + 1), 2 * iqr / len(x) ** (1 / 3) if iqr else np.inf)
        if measure in ("humidity", "casual", "registered", "count"):
            width = max(width, 1)
        bars = got[got.measure == measure].sort_values("bin")
        assert bars.bin.tolist() == list(range(1, int(np.ceil(span / width)) + 1))
        step = span / len(bars)
        place = np.minimum(np.floor((x - x.min()) / step + 1e-9), len(bars) - 1).astype(int)
        assert bars.n.tolist() == np.bincount(place, minlength=len(bars)).tolist()
        assert np.allclose(bars.lower, x.min() + step * np.arange(len(bars)))


def test_drift_is_the_largest_gap_between_distributions(spark, tiny_dir):
    got = ds.train_test_drift(spark, tiny_dir).toPandas().set_index("feature")
    sides = []
    for name in ("hourly_demand", "demand_test"):
        t = _table(tiny_dir, name).drop_duplicates("reading_id")
        t["at"] = pd.to_datetime(t.datetime.str.strip(), format="%Y-%m-%d %H:%M:%S", errors="coerce")
        t = t[t["at"].notna()]
        sides.append(t.assign(year=t["at"].dt.year, month=t["at"].dt.month, day=t["at"].dt.day, hour=t["at"].dt.hour))
    for feature in ds.DRIFT_FEATURES:
        a, b = (np.sort(t[feature].dropna().to_numpy(float)) for t in sides)
        x = np.union1d(a, b)
        gap = np.abs(np.searchsorted(a, x, "right") / len(a) - np.searchsorted(b, x, "right") / len(b)).max()
        row = got.loc[feature]
        assert (row.n_train, row.n_test) == (len(a), len(b))
        assert np.allclose([row.mean_train, row.mean_test, row.distance], [a.mean(), b.mean(), gap])


def _fit(rows, features, target):
    x = np.column_stack([np.ones(len(rows)), rows[features].to_numpy(float)])
    solved = np.linalg.lstsq(x, rows[target].to_numpy(float), rcond=None)[0]
    return lambda other: np.column_stack([np.ones(len(other)), other[features].to_numpy(float)]) @ solved


def _errors(actual, predicted):
    logs = np.log1p(np.clip(predicted, 0, None)) - np.log1p(actual)
    return [np.sqrt(np.mean((predicted - actual) ** 2)), np.sqrt(np.mean(logs**2))]


def test_treatments(spark, tiny_dir):
    got = dm.demand_treatment_comparison(spark, tiny_dir).toPandas().set_index("treatment")
    train = dm.clean_model_rows(spark, tiny_dir).select(*dm.FEATURES, "count").toPandas()
    test = dm.holdout_features(spark, tiny_dir).select("reading_id", *dm.FEATURES).toPandas()
    test = test.merge(_table(tiny_dir, "demand_test_counts")[["reading_id", "count"]], on="reading_id").dropna()
    wind = _fit(train[train.windspeed != 0], dm.WIND_PREDICTORS, "windspeed")
    calm = [t.assign(windspeed=np.where(t.windspeed == 0, wind(t), t.windspeed)) for t in (train, test)]
    q1, q3 = np.percentile(train.windspeed, [25, 75])
    usual = train[train.windspeed.between(q1 - 1.7 * (q3 - q1), q3 + 1.7 * (q3 - q1))]
    fewer = [f for f in dm.FEATURES if f not in ("atemp", "weekday")]
    cases = {
        "plain": (train, test, dm.FEATURES),
        "wind_imputed": (*calm, dm.FEATURES),
        "no_outliers": (usual, test, dm.FEATURES),
        "no_collinear": (train, test, fewer),
    }
    assert set(got.index) == set(cases)
    for name, (fit_rows, test_rows, features) in cases.items():
        want = _errors(test_rows["count"].to_numpy(float), _fit(fit_rows, features, "count")(test_rows))
        assert (got.loc[name].n_train, got.loc[name].n_test) == (len(fit_rows), len(test_rows))
        assert np.allclose(got.loc[name, ["rmse", "rmsle"]].astype(float), want, rtol=1e-6)


def test_wind_speed_by_season(spark, tiny_dir):
    got = dm.demand_windspeed_by_season(spark, tiny_dir).toPandas().set_index("reading_id")
    base = rd.with_features(rd.parsed_readings(dm.readings(spark, tiny_dir), dm.MEASURED_FEATURES))
    rows = base.select("reading_id", *dm.FEATURES).toPandas().set_index("reading_id")
    assert len(got) == len(rows)
    full = rows.dropna(subset=dm.WIND_PREDICTORS)
    city = _fit(full[full.windspeed != 0], dm.WIND_PREDICTORS, "windspeed")
    for season, part in full.groupby("season"):
        own = _fit(part[part.windspeed != 0], dm.WIND_PREDICTORS, "windspeed")
        unmeasured = part[part.windspeed == 0]
        found = got.loc[unmeasured.index]
        assert found.imputed.all()
        assert np.allclose(found.windspeed_city, city(unmeasured), atol=1e-5)
        assert np.allclose(found.windspeed_season, own(unmeasured), atol=1e-5)


def test_holdout_predictions_match_a_plain_fit(spark, tiny_dir):
    got = dm.demand_test_predictions(spark, tiny_dir).toPandas().set_index("reading_id").count_pred
    train = dm.clean_model_rows(spark, tiny_dir).select(*dm.FEATURES_WITH_DAY_TYPE, "count").toPandas()
    test = dm.holdout_features(spark, tiny_dir).select("reading_id", *dm.FEATURES_WITH_DAY_TYPE).toPandas()
    full = test.dropna()
    want = _fit(train, dm.FEATURES_WITH_DAY_TYPE, "count")(full)
    assert np.allclose(got.loc[full.reading_id], want, atol=1e-4)
    assert got.isna().sum() == len(test) - len(full)


def test_quantiles_of_a_group_with_many_values_use_several_tasks(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 3 > 0, 1).alias("k"), (F.col("id") * 7.5).alias("v"))
    # Small ranges would otherwise be merged.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        freq = aggregate.cut_into_ranges(aggregate.value_frequencies(rows, "k", "v"), "k")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sizes = [r["count"] for r in freq.groupBy("_part").count().collect()]
    assert len(sizes) > 1 and max(sizes) < 10_000
    got = {r.k: (r.n, r.q) for r in aggregate.quantiles_from_frequencies(freq, "k", {"q": 0.37}).collect()}
    ids = np.arange(20_000)
    for key, part in ((None, ids[ids % 3 == 0]), (1, ids[ids % 3 > 0])):
        assert got[key][0] == len(part)
        assert got[key][1] == pytest.approx(np.quantile(part * 7.5, 0.37))


def test_other_layouts_keep_hours_that_a_clock_change_skips(spark):
    df = spark.createDataFrame([("13/03/2011 02:30:00",), ("31/02/2011 02:30:00",), ("2011",)], "t string")
    got = [str(r[0]) for r in df.select(parse_timestamp(F.col("t"), "dd/MM/yyyy HH:mm:ss").cast("string")).collect()]
    assert got == ["2011-03-13 02:30:00", "None", "None"]


def test_density_of_a_constant_column_is_unknown(spark):
    df = spark.range(5).select(F.lit(3.0).alias("x"))
    assert {r.density for r in explore.kernel_density(df, "x", 4).collect()} == {None}


def test_scatter_series_add_up(spark):
    df = spark.range(100).select((F.col("id") % 10).alias("x"), "id", (F.col("id") % 2).alias("h"))
    series = explore.scatter_density(df, "x", "id", 5, hue=["h"]).groupBy("x_bin", "id_bin").agg(F.sum("n").alias("n"))
    assert sorted(series.collect()) == sorted(explore.scatter_density(df, "x", "id", 5).collect())
