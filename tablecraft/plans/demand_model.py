"""Feature scaling and the least-squares rental model.

Jobs take ``(spark, data_dir)``.  Statistics are always fitted on training
readings (``hourly_demand``) and applied to any table; fitted models and
submissions are written below the shared checkpoint folder.

The model's features are the weather codes and measurements plus calendar
parts of the reading hour.  Training rows are unique readings whose hour
parses, whose total equals casual + registered and which have every feature.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.models.moments import merged_moments, partial_moments
from tablecraft.models.reduce import principal_components, projection, reduce_collinear
from tablecraft.models.regression import (
    coefficient_table,
    fit_by_group,
    fit_from_moments,
    fit_linear,
    fit_scaled_target,
    impute_by_regression,
    regression_error,
    regression_errors,
    regression_pipeline,
)
from tablecraft.models.scaling import ColumnScaler
from tablecraft.models.split import train_test_split
from tablecraft.operators.explore import is_iqr_outlier
from tablecraft.plans.readings import parsed_readings, tasks_for, unique_readings, valid_readings, with_features
from tablecraft.session import ensure_checkpoint_dir, new_run_dir
from tablecraft.sources.tables import holdout, read_table, readings

WEATHER = ["temp", "atemp", "humidity", "windspeed"]
FEATURES = [
    "season",
    "holiday",
    "workingday",
    "weather",
    "temp",
    "atemp",
    "humidity",
    "windspeed",
    "year",
    "month",
    "day",
    "hour",
    "weekday",
]
FEATURES_WITH_DAY_TYPE = [*FEATURES, "day_type"]
# Features read from the table rather than derived from the hour.
MEASURED_FEATURES = ["season", "holiday", "workingday", "weather", *WEATHER]
SPLIT_SEED = 4548
TEST_FRACTION = 0.2

_RAW = [*MEASURED_FEATURES, "casual", "registered", "count"]


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique readings with a parsed hour, a consistent total and every feature."""
    base = with_features(parsed_readings(readings(spark, data_dir), _RAW))
    ok = F.coalesce(F.col("count") == F.col("casual") + F.col("registered"), F.lit(False))
    # Calendar parts are never missing once the hour has parsed, so only the
    # measured features are checked (keeping the parse out of the filter).
    return base.where(ok).dropna(subset=MEASURED_FEATURES)


def _held(rows: DataFrame, cols: list[str]) -> DataFrame:
    """The columns a fit and its scoring read, materialised so that readings are de-duplicated once."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.select("reading_id", *cols).checkpoint()


def clean_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings passing every ingest rule, with features and day type, none missing."""
    base = with_features(valid_readings(readings(spark, data_dir)))
    return base.dropna(subset=MEASURED_FEATURES)


def holdout_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout readings with the parsed hour and the same calendar features."""
    from tablecraft.plans.readings import reading_hour

    test = holdout(spark, data_dir).withColumn("rdate", reading_hour())
    return with_features(test)


def _null_if_missing(pred: str, cols) -> F.Column:
    missing = None
    for c in cols:
        term = F.col(c).isNull()
        missing = term if missing is None else missing | term
    return F.when(~missing, F.col(pred))


# ---------------------------------------------------------------------------
# Scaling.

_SCALE_SQL = """
WITH u AS (SELECT DISTINCT ON (reading_id) * FROM hourly_demand),
s AS (SELECT {stats} FROM u)
SELECT reading_id, {cols} FROM u, s
"""


def _scale_sql(centre: str, scale: str, source: str = "u") -> str:
    stats = ", ".join(
        f'{centre.format(c=c)} AS c_{c}, CASE WHEN coalesce({scale.format(c=c)}, 0) = 0 THEN 1 '
        f"ELSE {scale.format(c=c)} END AS s_{c}"
        for c in WEATHER
    )
    cols = ", ".join(f"({c} - c_{c}) / s_{c} AS {c}" for c in WEATHER)
    sql = _SCALE_SQL.format(stats=stats, cols=cols)
    if source != "u":
        sql = sql.replace("FROM u, s", f"FROM {source}, s")
    return sql


DEMAND_SCALE_MINMAX_SQL = _scale_sql("min({c})", "max({c}) - min({c})")
DEMAND_SCALE_STANDARD_SQL = _scale_sql("avg({c})", "stddev_pop({c})")
DEMAND_SCALE_ROBUST_SQL = _scale_sql(
    "quantile_cont({c}, 0.5)", "quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)"
)
HOLDOUT_SCALED_FEATURES_SQL = _scale_sql("avg({c})", "stddev_pop({c})", source="demand_test")


def _scaled(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    u = unique_readings(readings(spark, data_dir), WEATHER)
    model = ColumnScaler(inputCols=WEATHER, method=method).fit(u)
    return model.transform(u).select("reading_id", *WEATHER)


def demand_scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather features scaled to [0, 1] by the readings' min and max."""
    return _scaled(spark, data_dir, "minmax")


def demand_scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather features standardised by mean and population deviation."""
    return _scaled(spark, data_dir, "standard")


def demand_scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather features scaled by median and interquartile range."""
    return _scaled(spark, data_dir, "robust")


def holdout_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout weather features scaled with statistics of the training readings only."""
    train = unique_readings(readings(spark, data_dir), WEATHER)
    model = ColumnScaler(inputCols=WEATHER, method="standard").fit(train)
    return model.transform(holdout(spark, data_dir)).select("reading_id", *WEATHER)


# ---------------------------------------------------------------------------
# Split and fits.


def demand_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of readings with a valid hour; exactly ceil(0.2 n) test rows."""
    u = parsed_readings(readings(spark, data_dir), [])
    return train_test_split(u.select("reading_id"), "reading_id", TEST_FRACTION, SPLIT_SEED)


def demand_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients of hourly rentals on weather and calendar features."""
    model = fit_linear(model_rows(spark, data_dir), FEATURES, "count")
    return coefficient_table(model, spark)


def demand_regression_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample MSE, RMSE and RMSLE of the least-squares rental model."""
    rows = _held(model_rows(spark, data_dir), [*FEATURES, "count"])
    model = fit_linear(rows, FEATURES, "count", prediction="count_pred")
    return regression_error(model.transform(rows), "count", "count_pred")


def demand_scaled_target_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on standardised features and target; predictions back in rental units."""
    rows = _held(model_rows(spark, data_dir), [*FEATURES, "count"])
    model = fit_scaled_target(rows, FEATURES, "count", WEATHER, prediction="count_pred")
    return model.transform(rows).select("reading_id", "count_pred")


def rental_pipeline() -> Pipeline:
    """Scaler and least squares fitted and saved as one unit."""
    return regression_pipeline(FEATURES, "count", WEATHER, prediction="count_pred")


def demand_saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit scaler and regression as one unit, save, reload and score the holdout."""
    fitted = rental_pipeline().fit(model_rows(spark, data_dir))
    path = new_run_dir(spark, "rental-pipeline")
    fitted.write().save(path)
    loaded = PipelineModel.load(path)
    scored = loaded.transform(holdout_features(spark, data_dir))
    return scored.select("reading_id", _null_if_missing("count_pred", FEATURES).alias("count_pred"))


def weather_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standardised weather features reduced to two principal components."""
    u = unique_readings(readings(spark, data_dir), WEATHER).dropna(subset=WEATHER)
    stats, loadings = principal_components(u, WEATHER, 2)
    return u.select(
        "reading_id", projection(stats, loadings, 0).alias("pc1"), projection(stats, loadings, 1).alias("pc2")
    )


WEATHER_FEATURES_COMBINED_SQL = """
WITH u AS (SELECT DISTINCT ON (reading_id) reading_id, temp, atemp FROM hourly_demand),
s AS (SELECT avg(temp) AS mt, CASE WHEN coalesce(stddev_pop(temp), 0) = 0 THEN 1 ELSE stddev_pop(temp) END AS st,
             avg(atemp) AS ma, CASE WHEN coalesce(stddev_pop(atemp), 0) = 0 THEN 1 ELSE stddev_pop(atemp) END AS sa
      FROM u)
SELECT reading_id, ((temp - mt) / st + (atemp - ma) / sa) / 2 AS temp_atemp FROM u, s
"""


def weather_features_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air and felt temperature, strongly collinear, combined into one feature.

    Each is standardised by its mean and population deviation over the unique
    readings; ``temp_atemp`` is the mean of the two z-scores (NULL where
    either is missing).
    """
    u = unique_readings(readings(spark, data_dir), ["temp", "atemp"])
    return reduce_collinear(u, ["temp", "atemp"], method="mean", name="temp_atemp").select("reading_id", "temp_atemp")


WIND_PREDICTORS = [f for f in FEATURES if f != "windspeed"]


def windspeed_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmeasured wind speed (0) replaced by a least-squares prediction.

    The model is fitted on readings with a measured wind speed and every
    predictor; it is applied only where the wind speed is 0.
    """
    rows = _held(with_features(parsed_readings(readings(spark, data_dir), MEASURED_FEATURES)), FEATURES)
    imputed = impute_by_regression(
        rows,
        "windspeed",
        WIND_PREDICTORS,
        sentinel=0,
        flag="imputed",
        required=[c for c in MEASURED_FEATURES if c in WIND_PREDICTORS],
    )
    return imputed.select("reading_id", "windspeed", "imputed")


def demand_model_train_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on a seeded 80/20 split of clean readings; report held-out errors.

    The fitted model and the split settings are saved together.
    """
    ensure_checkpoint_dir(spark)
    # Materialised once: the split counts and scans the rows several times.
    rows = clean_model_rows(spark, data_dir).select("reading_id", *FEATURES_WITH_DAY_TYPE, "count").checkpoint()
    split = train_test_split(rows, "reading_id", TEST_FRACTION, SPLIT_SEED)
    train = split.where(~F.col("is_test"))
    test = split.where(F.col("is_test"))
    model = fit_linear(train, FEATURES_WITH_DAY_TYPE, "count", prediction="count_pred")
    path = new_run_dir(spark, "rental-model")
    model.write().save(f"{path}/model")
    n_train = model.getOrDefault(model.numRows)
    errors = regression_error(model.transform(test), "count", "count_pred")
    settings = {"seed": SPLIT_SEED, "test_fraction": TEST_FRACTION, "key": "reading_id", "n_train": n_train}
    spark.createDataFrame([(json.dumps(settings),)], "settings string").write.text(f"{path}/split")
    return errors.select(
        F.lit(n_train).cast("long").alias("n_train"), F.col("n").alias("n_test"), "rmse", "rmsle"
    )


def demand_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all clean readings, predict every holdout reading, write the submission."""
    model = fit_linear(clean_model_rows(spark, data_dir), FEATURES_WITH_DAY_TYPE, "count", prediction="count_pred")
    scored = model.transform(holdout_features(spark, data_dir))
    submission = scored.select(
        "reading_id", "datetime", _null_if_missing("count_pred", FEATURES_WITH_DAY_TYPE).alias("count_pred")
    )
    path = new_run_dir(spark, "rental-submission")
    submission.write.parquet(path)
    return spark.read.parquet(path)


REDUCE_COLLINEAR_MEAN_SQL = WEATHER_FEATURES_COMBINED_SQL.replace(
    "SELECT DISTINCT ON (reading_id) reading_id, temp, atemp", "SELECT DISTINCT ON (reading_id) *"
).replace("AS temp_atemp", "AS warmth, humidity, windspeed")


def reduce_collinear_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather features with air and felt temperature replaced by the mean of their z-scores."""
    u = unique_readings(readings(spark, data_dir), WEATHER)
    reduced = reduce_collinear(u, ["temp", "atemp"], method="mean", name="warmth")
    return reduced.select("reading_id", "warmth", "humidity", "windspeed")


def demand_windspeed_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmeasured wind speed predicted by a fit per season, beside one city-wide fit.

    All fits come from one pass over the readings, however many season codes occur.
    """
    base = with_features(parsed_readings(readings(spark, data_dir), MEASURED_FEATURES))
    rows = _held(base, FEATURES)
    cols = [*WIND_PREDICTORS, "windspeed"]
    partial = partial_moments(rows.where("windspeed != 0"), cols, by="season")
    measured = merged_moments(partial, cols)
    city = fit_from_moments(measured, WIND_PREDICTORS, "windspeed").prediction() if measured.n else F.lit(None).cast("double")
    own = fit_by_group(partial, cols, WIND_PREDICTORS, "windspeed", "season").drop("n")
    by_season = F.col("intercept")
    for i, c in enumerate(WIND_PREDICTORS):
        by_season = by_season + F.col("coefficients")[i] * F.col(c)
    # One small row per season code goes to every task; dealt out by season, the readings would fill four tasks.
    rows = rows.join(F.broadcast(own), "season", "left")
    missing = F.coalesce(F.col("windspeed") == 0, F.lit(False))
    return rows.select(
        "reading_id",
        "season",
        F.when(missing, by_season).otherwise(F.col("windspeed")).alias("windspeed_season"),
        F.when(missing, city).otherwise(F.col("windspeed")).alias("windspeed_city"),
        missing.alias("imputed"),
    )


def demand_treatment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout error of the rental model under each treatment of the features.

    Compared are the plain features, imputed wind speed, training without
    wind-speed outliers, and features without the collinear ones.
    """
    cols = [*FEATURES, "count"]
    train = _held(clean_model_rows(spark, data_dir), cols)
    observed = read_table(spark, data_dir, "demand_test_counts").where(F.col("count").isNotNull())
    hours = holdout_features(spark, data_dir).select("reading_id", *FEATURES).dropna()
    tasks = tasks_for(observed, int(spark.conf.get("spark.sql.shuffle.partitions")))
    test = hours.repartition(tasks, "reading_id").join(observed.select("reading_id", "count"), "reading_id")

    # One pass keeps the moments apart by what the treatments tell apart; every fit is a sum of these parts.
    calm, outlier = F.col("windspeed") == 0, is_iqr_outlier(train, "windspeed", 1.7)
    partial = partial_moments(train.withColumn("kind", calm.cast("int") + 2 * outlier.cast("int")), cols, by="kind")
    measured, still, measured_outliers, still_outliers = (
        merged_moments(partial.where(F.col("kind") == kind), cols) for kind in range(4)
    )
    usual, windy, unmeasured = measured.plus(still), measured.plus(measured_outliers), still.plus(still_outliers)
    everything = windy.plus(unmeasured)
    wind = fit_from_moments(windy, WIND_PREDICTORS, "windspeed")
    (_, intercept), *terms = wind.terms()
    imputed = windy.plus(unmeasured.mapped("windspeed", intercept, dict(terms)))
    models = {
        "plain": fit_from_moments(everything, FEATURES, "count"),
        "wind_imputed": fit_from_moments(imputed, FEATURES, "count"),
        "no_outliers": fit_from_moments(usual, FEATURES, "count"),
        "no_collinear": fit_from_moments(everything, [f for f in FEATURES if f not in ("atemp", "weekday")], "count"),
    }
    predictions = {name: model.prediction() for name, model in models.items()}
    speed = models["wind_imputed"].terms()[1 + FEATURES.index("windspeed")][1]
    predictions["wind_imputed"] += F.when(calm, F.lit(speed) * wind.prediction()).otherwise(0.0)
    n_train = F.create_map(*[F.lit(x) for name, m in models.items() for x in (name, m.getOrDefault(m.numRows))])
    return regression_errors(test, "count", predictions).select(
        F.col("name").alias("treatment"), n_train[F.col("name")].cast("long").alias("n_train"), F.col("n").alias("n_test"), "rmse", "rmsle"
    )
