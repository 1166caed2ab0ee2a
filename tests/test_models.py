"""Scaling, split and least-squares jobs: SQL, NumPy and stated laws."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablecraft.models.regression import fit_linear
from tablecraft.models.split import train_test_split
from tablecraft.plans import demand_model as dm
from tests.conftest import data_root
from tests.oracle import assert_same

SCALE_JOBS = [
    ("demand_scale_minmax", dm.DEMAND_SCALE_MINMAX_SQL),
    ("demand_scale_standard", dm.DEMAND_SCALE_STANDARD_SQL),
    ("demand_scale_robust", dm.DEMAND_SCALE_ROBUST_SQL),
    ("holdout_scaled_features", dm.HOLDOUT_SCALED_FEATURES_SQL),
    ("weather_features_combined", dm.WEATHER_FEATURES_COMBINED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", SCALE_JOBS, ids=[j[0] for j in SCALE_JOBS])
def test_scaling_matches_sql(spark, name, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(getattr(dm, name)(spark, data_dir), sql, data_dir, rel=1e-6)


def _numpy_fit(pdf, features, target):
    x = np.column_stack([np.ones(len(pdf))] + [pdf[c].astype(float).to_numpy() for c in features])
    y = pdf[target].astype(float).to_numpy()
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    return beta, x @ beta


def test_linear_fit_matches_numpy(spark, tiny_dir):
    rows = dm.model_rows(spark, tiny_dir).select("reading_id", *dm.FEATURES, "count").toPandas()
    beta, _ = _numpy_fit(rows, dm.FEATURES, "count")
    got = {r.term: r.coefficient for r in dm.demand_linear_fit(spark, tiny_dir).collect()}
    want = dict(zip(["intercept", *dm.FEATURES], beta))
    for term, value in want.items():
        assert math.isclose(got[term], value, rel_tol=1e-6, abs_tol=1e-6), term


def test_regression_error_matches_numpy(spark, tiny_dir):
    rows = dm.model_rows(spark, tiny_dir).select("reading_id", *dm.FEATURES, "count").toPandas()
    _, pred = _numpy_fit(rows, dm.FEATURES, "count")
    y = rows["count"].astype(float).to_numpy()
    got = dm.demand_regression_error(spark, tiny_dir).first()
    assert got.n == len(rows)
    assert math.isclose(got.mse, float(np.mean((y - pred) ** 2)), rel_tol=1e-6)
    rmsle = math.sqrt(float(np.mean((np.log1p(np.maximum(pred, 0)) - np.log1p(y)) ** 2)))
    assert math.isclose(got.rmsle, rmsle, rel_tol=1e-6)
    assert got.n_clipped == int((pred < 0).sum())


def test_scaled_target_and_saved_unit_equal_plain_fit(spark, tiny_dir):
    rows = dm.model_rows(spark, tiny_dir)
    plain = fit_linear(rows, dm.FEATURES, "count", prediction="p")
    want = {r.reading_id: r.p for r in plain.transform(rows).select("reading_id", "p").collect()}
    scaled = {r.reading_id: r.count_pred for r in dm.demand_scaled_target_fit(spark, tiny_dir).collect()}
    assert scaled.keys() == want.keys()
    assert all(math.isclose(scaled[k], want[k], rel_tol=1e-7, abs_tol=1e-6) for k in want)
    hold = dm.holdout_features(spark, tiny_dir)
    expected = {r.reading_id: r.p for r in plain.transform(hold).select("reading_id", "p").collect()}
    saved = {r.reading_id: r.count_pred for r in dm.demand_saved_model_scoring(spark, tiny_dir).collect()}
    assert saved.keys() == expected.keys()
    for k, v in expected.items():
        if v is None:
            assert saved[k] is None
        else:
            assert math.isclose(saved[k], v, rel_tol=1e-7, abs_tol=1e-6)


def test_rank_deficient_design_still_predicts(spark, tiny_dir):
    # day_type is 1 + holiday - workingday, so the design is exactly collinear.
    rows = dm.clean_model_rows(spark, tiny_dir)
    model = fit_linear(rows, dm.FEATURES_WITH_DAY_TYPE, "count", prediction="p")
    reduced = fit_linear(rows, dm.FEATURES, "count", prediction="q")
    both = reduced.transform(model.transform(rows)).select("p", "q").toPandas()
    assert np.allclose(both["p"], both["q"], rtol=1e-6, atol=1e-6)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_split_is_exact_and_stable(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    first = dm.demand_train_test_split(spark, data_dir)
    n = first.count()
    n_test = first.where("is_test").count()
    assert n_test == math.ceil(0.2 * n)
    again = dm.demand_train_test_split(spark, data_dir).repartition(3)
    a = sorted((r.reading_id, r.is_test) for r in first.collect())
    b = sorted((r.reading_id, r.is_test) for r in again.collect())
    assert a == b


def test_split_takes_the_smallest_hashes(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "key")
    out = train_test_split(df, "key", 0.3, seed=7)
    assert out.where("is_test").count() == 1500
    keys = [r.key for r in out.where("is_test").collect()]
    hashed = df.select("key", F.xxhash64(F.lit(7), F.col("key")).alias("h")).toPandas()
    smallest = set(hashed.sort_values(["h", "key"]).head(1500)["key"])
    assert set(keys) == smallest


def test_model_train_score_counts(spark, tiny_dir):
    out = dm.demand_model_train_score(spark, tiny_dir).first()
    n = dm.clean_model_rows(spark, tiny_dir).count()
    assert out.n_test == math.ceil(0.2 * n) and out.n_train + out.n_test == n
    assert out.rmse > 0 and out.rmsle > 0


def test_test_predictions_cover_holdout(spark, tiny_dir):
    out = dm.demand_test_predictions(spark, tiny_dir)
    hold = dm.holdout_features(spark, tiny_dir)
    assert out.count() == hold.count()
    assert out.columns == ["reading_id", "datetime", "count_pred"]


def test_principal_components_match_numpy(spark, tiny_dir):
    pcs = dm.weather_principal_components(spark, tiny_dir).toPandas().sort_values("reading_id")
    from tablecraft.plans.readings import unique_readings
    from tablecraft.sources.tables import readings

    raw = unique_readings(readings(spark, tiny_dir), dm.WEATHER).dropna().toPandas().sort_values("reading_id")
    x = raw[dm.WEATHER].to_numpy(dtype=float)
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(z.T, bias=True))
    top = vecs[:, np.argsort(vals)[::-1][:2]]
    for c in range(2):
        if top[np.argmax(np.abs(top[:, c])), c] < 0:
            top[:, c] *= -1
    proj = z @ top
    assert np.allclose(pcs[["pc1", "pc2"]].to_numpy(), proj, atol=1e-6)


def test_windspeed_imputation_replaces_only_zeros(spark, tiny_dir):
    out = dm.windspeed_imputation(spark, tiny_dir)
    from tablecraft.plans.readings import parsed_readings
    from tablecraft.sources.tables import readings

    base = parsed_readings(readings(spark, tiny_dir), ["windspeed"]).select("reading_id", F.col("windspeed").alias("w0"))
    joined = out.join(base, "reading_id").toPandas()
    assert len(joined) == base.count() == out.count()
    kept = joined[joined.w0 != 0]
    assert (kept.windspeed == kept.w0).all() and not kept.imputed.any()
    assert joined[joined.w0 == 0].imputed.all()


def test_hash_threshold_split_is_close_and_stable(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "key")
    out = train_test_split(df, "key", 0.2, seed=5, exact=False)
    n_test = out.where("is_test").count()
    assert abs(n_test - 4000) < 4 * math.sqrt(20000 * 0.2 * 0.8)
    again = train_test_split(df.repartition(7), "key", 0.2, seed=5, exact=False)
    assert sorted(r.key for r in out.where("is_test").collect()) == sorted(r.key for r in again.where("is_test").collect())
