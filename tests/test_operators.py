"""Operators on small frames built here, checked against pandas and NumPy.

All rows below are made up for the tests, including the odd ones (missing
values, ties, a constant column).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablecraft.models.regression import (
    feature_target,
    fit_linear,
    fit_scaled_target,
    impute_by_regression,
    regression_pipeline,
)
from tablecraft.models.scaling import ColumnScaler, apply_scaler, inverse_scale
from tablecraft.operators import aggregate as agg
from tablecraft.operators import explore, ordering, select


@pytest.fixture(scope="module")
def points(spark):
    rows = [
        (1, "a", 0, 1.0, 2.0, 5.0),
        (2, "a", 1, 2.0, None, 7.0),
        (3, "b", 0, 3.0, 1.0, 0.0),
        (4, "b", 1, None, 4.0, 11.0),
        (5, "b", 1, 5.0, 3.0, 0.0),
        (6, "c", 0, 6.0, 6.0, 17.0),
        (7, "c", 0, 6.0, 5.0, 18.0),
        (8, "c", 1, 8.0, 9.0, 0.0),
    ]
    return spark.createDataFrame(rows, "id long, seg string, hour int, x double, y double, z double")


def test_set_index_marks_label_for_rows_by_label(points):
    marked = ordering.set_index(points, "id")
    assert ordering.label_columns(marked) == ["id"]
    got = sorted(r.id for r in ordering.rows_by_label(marked, lo=3, hi=5).collect())
    assert got == [3, 4, 5]
    with pytest.raises(ValueError):
        ordering.rows_by_label(points, lo=1, hi=2)


def test_count_distinct_and_segment_profile(points):
    assert agg.count_distinct(points, "x").first()[0] == 6
    assert agg.count_distinct(points, ["seg", "hour"]).first()[0] == 6
    got = {(r.seg, r.hour): r.mean_x for r in agg.segment_profile(points, "seg", "hour", ["x"]).collect()}
    pdf = points.toPandas()
    want = pdf.groupby(["seg", "hour"])["x"].mean().to_dict()
    for k, v in want.items():
        if pd.isna(v):
            assert got[k] is None
        else:
            assert math.isclose(got[k], v)


def test_cast_and_arithmetic(points):
    out = select.arithmetic(
        select.cast_columns(points, {"hour": "double"}),
        {"ratio": select.safe_divide(F.col("x"), F.col("hour")), "root": F.sqrt("y")},
    )
    rows = {r.id: r for r in out.collect()}
    assert dict(out.dtypes)["hour"] == "double"
    assert rows[1].ratio is None and rows[2].ratio == 2.0
    assert rows[2].root is None and math.isclose(rows[6].root, math.sqrt(6.0))


@pytest.mark.parametrize("method", ["minmax", "standard", "robust"])
def test_inverse_scale_undoes_scaling(points, method):
    model = ColumnScaler(inputCols=["x", "y"], method=method).fit(points)
    back = inverse_scale(model, apply_scaler(model, points)).select("id", "x", "y").collect()
    orig = {r.id: (r.x, r.y) for r in points.collect()}
    for r in back:
        for got, want in zip((r.x, r.y), orig[r.id]):
            assert (got is None and want is None) or math.isclose(got, want, abs_tol=1e-9)


def test_feature_target_rejects_unknown_columns(points):
    feats, df = feature_target(points, "z", exclude=["seg"], keys=["id"])
    assert feats == ["hour", "x", "y"] and df.columns == ["id", "hour", "x", "y", "z"]
    with pytest.raises(ValueError):
        feature_target(points, "z", exclude=["nope"])


def test_impute_by_regression_matches_numpy(points):
    out = {r.id: (r.z, r.filled) for r in impute_by_regression(points, "z", ["x", "y"], 0, flag="filled").collect()}
    pdf = points.toPandas()
    fit = pdf[(pdf.z != 0) & pdf.x.notna() & pdf.y.notna()]
    a = np.column_stack([np.ones(len(fit)), fit.x, fit.y])
    beta, *_ = np.linalg.lstsq(a, fit.z, rcond=None)
    for row in pdf.itertuples():
        got, filled = out[row.id]
        if row.z != 0:
            assert got == row.z and not filled
        else:
            assert filled and math.isclose(got, beta[0] + beta[1] * row.x + beta[2] * row.y, rel_tol=1e-9)


def test_scaled_target_and_pipeline_predict_like_plain_fit(spark, points, tmp_path):
    data = points.dropna()
    plain = {r.id: r.p for r in fit_linear(data, ["x", "y"], "z", prediction="p").transform(data).collect()}
    scaled = fit_scaled_target(data, ["x", "y"], "z", ["x", "y"], prediction="p").transform(data)
    assert scaled.columns == [*data.columns, "p"]
    for r in scaled.collect():
        assert math.isclose(r.p, plain[r.id], rel_tol=1e-9, abs_tol=1e-9)
    from pyspark.ml import PipelineModel

    fitted = regression_pipeline(["x", "y"], "z", ["x", "y"], prediction="p").fit(data)
    fitted.write().save(str(tmp_path / "unit"))
    reloaded = PipelineModel.load(str(tmp_path / "unit"))
    for r in reloaded.transform(data).collect():
        assert math.isclose(r.p, plain[r.id], rel_tol=1e-9, abs_tol=1e-9)


def test_bootstrap_interval_is_stable_and_near_normal_theory(spark):
    rng = np.random.default_rng(3)
    values = np.round(rng.normal(50.0, 10.0, 4000)).astype(int)
    df = spark.createDataFrame(
        pd.DataFrame({"g": np.repeat([1, 2], 2000), "v": values}).astype({"g": "int32", "v": "int32"})
    )
    first = {r.g: r for r in explore.bootstrap_interval(df, "g", "v", replicates=400).collect()}
    again = {r.g: r for r in explore.bootstrap_interval(df.repartition(5), "g", "v", replicates=400).collect()}
    for g in (1, 2):
        a, b = first[g], again[g]
        assert (a.n, a.lower, a.upper) == (b.n, b.lower, b.upper)
        sample = values[(g - 1) * 2000 : g * 2000]
        half = 1.959964 * sample.std(ddof=1) / math.sqrt(len(sample))
        assert a.lower < a.mean < a.upper
        assert math.isclose(a.upper - a.lower, 2 * half, rel_tol=0.2)


@pytest.mark.parametrize("reverse", [False, True])
def test_global_fill_matches_pandas(spark, reverse):
    from tablecraft.operators.missing import backward_fill, forward_fill

    rng = np.random.default_rng(11)
    n = 400
    values = rng.integers(0, 100, n).astype(float)
    values[rng.random(n) < 0.5] = np.nan
    values[:40] = np.nan  # a run of gaps longer than one bucket
    values[150:260] = np.nan
    pdf = pd.DataFrame({"t": np.arange(n), "v": values})
    df = spark.createDataFrame(pdf).withColumn("v", F.when(~F.isnan("v"), F.col("v")))
    fill = backward_fill if reverse else forward_fill
    out = fill(df.repartition(7), ["v"], ["t"], flag="filled", num_buckets=12).toPandas().sort_values("t")
    want = pdf["v"].bfill() if reverse else pdf["v"].ffill()
    got = out["v"].to_numpy(dtype=float)
    assert np.array_equal(np.isnan(got), np.isnan(want.to_numpy())), "gaps differ"
    assert np.allclose(got[~np.isnan(got)], want.to_numpy()[~np.isnan(got)])
    expected_flag = pdf["v"].isna() & want.notna()
    assert (out["filled"].to_numpy() == expected_flag.to_numpy()).all()
