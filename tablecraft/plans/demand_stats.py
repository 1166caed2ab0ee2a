"""Exploratory statistics over the hourly demand readings.

Each job takes ``(spark, data_dir)`` and returns the small table behind one
chart or check: hourly profiles, distributions, gaps in the counter series,
correlations.  Work is expressed as grouped aggregates over the full data;
whole-table parameters are scalar subqueries.  The ``*_SQL`` constants are
the same questions in DuckDB SQL, used by the tests.

Unless a job says otherwise its input is ``unique_readings`` (one row per
reading id) and, where the hour is needed, ``parsed_readings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.rowwise import apply_rows_once
from tablecraft.functions.rules import day_type
from tablecraft.operators import aggregate as agg
from tablecraft.operators import explore, missing, ordering, profile, timeseries
from tablecraft.plans.readings import parsed_readings, unique_readings, with_features
from tablecraft.session import new_run_dir
from tablecraft.sources.tables import holdout, readings, stations

# DuckDB building blocks: unique readings, and those whose hour parses.
_U = "WITH u AS (SELECT DISTINCT ON (reading_id) * FROM hourly_demand)"
_P = (
    _U
    + """, p AS (SELECT *, try_strptime(trim(datetime), '%Y-%m-%d %H:%M:%S') AS rdate FROM u
          WHERE try_strptime(trim(datetime), '%Y-%m-%d %H:%M:%S') IS NOT NULL)"""
)
_DAY_TYPE_SQL = (
    "CAST(CASE WHEN holiday = 0 AND workingday = 1 THEN 0 WHEN holiday = 0 AND workingday = 0 THEN 1 "
    "WHEN holiday = 1 AND workingday = 0 THEN 2 END AS INTEGER)"
)

MEASURED = ["temp", "atemp", "humidity", "windspeed", "casual", "registered", "count"]
WEATHER_FEATURES = ["temp", "atemp", "humidity", "windspeed"]


HOURLY_PROFILE_BY_DAY_TYPE_SQL = (
    _P
    + f"""
SELECT * FROM (
  SELECT {_DAY_TYPE_SQL} AS day_type, CAST(hour(rdate) AS INTEGER) AS hour,
         avg("count") AS mean_count, avg(casual) AS mean_casual, avg(registered) AS mean_registered,
         count(*) AS n_rows
  FROM p GROUP BY 1, 2)
WHERE day_type IS NOT NULL
"""
)


def hourly_profile_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rentals by hour of day for working days, weekends and holidays."""
    base = parsed_readings(readings(spark, data_dir), ["holiday", "workingday", "casual", "registered", "count"])
    typed = base.select(
        day_type(F.col("holiday"), F.col("workingday")).alias("day_type"),
        F.hour("rdate").alias("hour"),
        "casual",
        "registered",
        "count",
    ).where(F.col("day_type").isNotNull())
    return typed.groupBy("day_type", "hour").agg(
        F.avg("count").alias("mean_count"),
        F.avg("casual").alias("mean_casual"),
        F.avg("registered").alias("mean_registered"),
        F.count(F.lit(1)).alias("n_rows"),
    )


HOURLY_PROFILE_BY_SEASON_SQL = (
    _P
    + """
SELECT season, CAST(hour(rdate) AS INTEGER) AS hour, avg("count") AS mean_count,
       avg(casual) AS mean_casual, avg(registered) AS mean_registered
FROM p GROUP BY 1, 2
"""
)


def hourly_profile_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rentals by hour of day within each season, in one grouping pass.

    The same table a per-season filter-and-average loop would build, from a
    single aggregation over the unique readings whose hour parses.
    """
    base = parsed_readings(readings(spark, data_dir), ["season", "casual", "registered", "count"])
    return agg.segment_profile(
        base.withColumn("hour", F.hour("rdate")), "season", "hour", ["count", "casual", "registered"]
    )


def _humidity_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_readings(readings(spark, data_dir), ["station_id", "counter_no", "humidity"])


_FILL_SQL = (
    _P
    + """
SELECT reading_id, CAST(coalesce(humidity, {fn}(humidity IGNORE NULLS) OVER (
         PARTITION BY station_id, counter_no ORDER BY rdate {frame})) AS INTEGER) AS humidity,
       humidity IS NULL AND {fn}(humidity IGNORE NULLS) OVER (
         PARTITION BY station_id, counter_no ORDER BY rdate {frame}) IS NOT NULL AS filled
FROM p
"""
)

DEMAND_FORWARD_FILL_HUMIDITY_SQL = _FILL_SQL.format(
    fn="last", frame="ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
)
DEMAND_BACKWARD_FILL_HUMIDITY_SQL = _FILL_SQL.format(
    fn="first", frame="ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"
)


def demand_forward_fill_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing humidity takes the last known value of the same counter's series."""
    series = _humidity_series(spark, data_dir)
    out = missing.forward_fill(series, ["humidity"], ["rdate"], ["station_id", "counter_no"], flag="filled")
    return out.select("reading_id", "humidity", "filled")


def demand_backward_fill_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing humidity takes the next known value of the same counter's series."""
    series = _humidity_series(spark, data_dir)
    out = missing.backward_fill(series, ["humidity"], ["rdate"], ["station_id", "counter_no"], flag="filled")
    return out.select("reading_id", "humidity", "filled")


def _column_info_sql() -> str:
    types = {
        "reading_id": "bigint", "station_id": "bigint", "counter_no": "int", "datetime": "string",
        "season": "int", "holiday": "int", "workingday": "int", "weather": "int", "temp": "double",
        "atemp": "double", "humidity": "int", "windspeed": "double", "casual": "int",
        "registered": "int", "count": "int", "loaded_at": "timestamp_ntz",
    }
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(\"{c}\") AS non_null, "
        f"count(*) - count(\"{c}\") AS n_null FROM hourly_demand"
        for c, t in types.items()
    )


DEMAND_COLUMN_INFO_SQL = _column_info_sql()


def demand_column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, non-null and null counts of every raw reading column (copies included)."""
    return profile.column_info(readings(spark, data_dir))


DEMAND_DESCRIBE_NUMERIC_SQL = (
    _U
    + " "
    + " UNION ALL ".join(
        f"""SELECT '{c}' AS column_name, count("{c}") AS n, avg("{c}") AS mean, stddev_samp("{c}") AS std,
       CAST(min("{c}") AS DOUBLE) AS min, quantile_cont("{c}", 0.25) AS q25, quantile_cont("{c}", 0.5) AS q50,
       quantile_cont("{c}", 0.75) AS q75, CAST(max("{c}") AS DOUBLE) AS max FROM u"""
        for c in MEASURED
    )
)


def demand_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of the measured columns."""
    return profile.describe_numeric(unique_readings(readings(spark, data_dir), MEASURED), MEASURED)


DEMAND_VALUE_COUNTS_SQL = (
    _U
    + """
SELECT holiday, workingday, weather, count(*) AS n_rows FROM u
WHERE holiday IS NOT NULL AND workingday IS NOT NULL AND weather IS NOT NULL
GROUP BY 1, 2, 3
"""
)


def demand_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of (holiday, workingday, weather) combinations."""
    cols = ["holiday", "workingday", "weather"]
    return agg.value_counts(unique_readings(readings(spark, data_dir), cols), cols)


STATIONS_IN_ARRIVAL_ORDER_SQL = """
SELECT station_id, first_loaded_at,
       CAST(row_number() OVER (ORDER BY first_loaded_at, station_id) AS INTEGER) AS arrival_rank
FROM (SELECT station_id, min(loaded_at) AS first_loaded_at FROM hourly_demand GROUP BY station_id)
"""


def stations_in_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations ranked by the arrival of their first reading."""
    firsts = agg.distinct_values(readings(spark, data_dir), "station_id", "loaded_at", name="first_loaded_at")
    ranked = ordering.number_rows(firsts, ["first_loaded_at", "station_id"], name="_pos")
    return ranked.select("station_id", "first_loaded_at", (F.col("_pos") + 1).cast("int").alias("arrival_rank"))


DEMAND_DISTINCT_COUNTS_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT reading_id) AS n_readings, count(DISTINCT station_id) AS n_stations,
       count(DISTINCT (station_id, counter_no)) AS n_counters,
       count(DISTINCT try_strptime(trim(datetime), '%Y-%m-%d %H:%M:%S')) AS n_hours
FROM hourly_demand
"""


def demand_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact counts of rows, readings, stations, counters and parseable hours."""
    from tablecraft.plans.readings import reading_hour

    raw = readings(spark, data_dir).withColumn("hour", reading_hour())
    counts = {"n_readings": "reading_id", "n_stations": "station_id", "n_counters": ["station_id", "counter_no"], "n_hours": "hour"}
    return agg.count_distinct_each(raw, counts)


DEMAND_COLUMN_BOUNDS_SQL = """
SELECT min(try_strptime(trim(datetime), '%Y-%m-%d %H:%M:%S')) AS min_rdate,
       max(try_strptime(trim(datetime), '%Y-%m-%d %H:%M:%S')) AS max_rdate,
       min(temp) AS min_temp, max(temp) AS max_temp, min("count") AS min_count, max("count") AS max_count,
       min(loaded_at) AS min_loaded_at, max(loaded_at) AS max_loaded_at
FROM hourly_demand
"""


def demand_column_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table bounds of hour, temperature, rentals and arrival time."""
    from tablecraft.plans.readings import reading_hour

    raw = readings(spark, data_dir).select(reading_hour().alias("rdate"), "temp", "count", "loaded_at")
    return agg.column_bounds(raw, ["rdate", "temp", "count", "loaded_at"]).select(
        "min_rdate", "max_rdate", "min_temp", "max_temp", "min_count", "max_count", "min_loaded_at", "max_loaded_at"
    )


DEMAND_COUNT_QUANTILES_SQL = (
    _U
    + """
SELECT station_id, count(*) AS n, quantile_cont("count", 0.25) AS q25, quantile_cont("count", 0.5) AS q50,
       quantile_cont("count", 0.75) AS q75, quantile_cont("count", 0.9) AS q90
FROM u WHERE "count" IS NOT NULL GROUP BY station_id
"""
)


def demand_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated quartiles and 90th percentile of rentals per station."""
    u = unique_readings(readings(spark, data_dir), ["station_id", "count"])
    return agg.exact_quantiles(
        u, "station_id", "count", {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q90": 0.9}
    )


STATION_APPROX_QUANTILES_SQL = None


def station_approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of rentals per station.

    Greenwald-Khanna summaries with accuracy 10,000: the rank error is at
    most n / 10,000, well inside one per cent, and each station's summary has
    bounded size however many readings it holds.
    """
    u = unique_readings(readings(spark, data_dir), ["station_id", "count"])
    out = agg.approx_quantiles(u, "station_id", "count", {"approx_median": 0.5, "approx_p90": 0.9})
    return out.select("station_id", "n", F.col("approx_median").cast("int"), F.col("approx_p90").cast("int"))


def daily_active_counters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active counters per day (HyperLogLog++, about 1% error)."""
    from tablecraft.plans.readings import reading_hour

    raw = readings(spark, data_dir).select(reading_hour().alias("rdate"), "station_id", "counter_no")
    return (
        raw.where(F.col("rdate").isNotNull())
        .groupBy(F.to_date("rdate").alias("reading_date"))
        .agg(F.approx_count_distinct(F.struct("station_id", "counter_no"), 0.01).alias("approx_counters"))
    )


_P_RAW = """WITH p AS (SELECT *, try_strptime(trim(datetime), '%Y-%m-%d %H:%M:%S') AS rdate FROM hourly_demand
              WHERE try_strptime(trim(datetime), '%Y-%m-%d %H:%M:%S') IS NOT NULL)"""

DEMAND_TIME_GAPS_SQL = (
    _P_RAW
    + """
SELECT station_id, counter_no, min(rdate) AS first_hour, max(rdate) AS last_hour,
       CAST(floor(epoch(max(rdate) - min(rdate)) / 3600) + 1 AS BIGINT) AS expected,
       count(DISTINCT rdate) AS observed,
       CAST(floor(epoch(max(rdate) - min(rdate)) / 3600) + 1 AS BIGINT) <> count(DISTINCT rdate) AS has_gaps
FROM p GROUP BY station_id, counter_no
"""
)


def demand_time_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per counter series: first and last hour, expected and observed slots."""
    from tablecraft.plans.readings import reading_hour

    raw = readings(spark, data_dir).select("station_id", "counter_no", reading_hour().alias("rdate"))
    return timeseries.time_gaps(raw, "rdate", ["station_id", "counter_no"])


DEMAND_MISSING_HOURS_SQL = (
    _P_RAW
    + """,
s AS (SELECT station_id, counter_no, min(rdate) AS f, max(rdate) AS l FROM p GROUP BY 1, 2),
g AS (SELECT station_id, counter_no, unnest(generate_series(f, l, INTERVAL 1 HOUR)) AS slot FROM s)
SELECT g.station_id, g.counter_no, g.slot,
       EXISTS (SELECT 1 FROM p WHERE p.station_id = g.station_id AND p.counter_no = g.counter_no
               AND p.rdate = g.slot) AS observed
FROM g
"""
)


def demand_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full hourly grid of each counter series, flagged where a reading exists."""
    from tablecraft.plans.readings import reading_hour

    raw = readings(spark, data_dir).select("station_id", "counter_no", reading_hour().alias("rdate"))
    return timeseries.time_grid(raw, "rdate", ["station_id", "counter_no"])


DEMAND_MONTHLY_TREND_SQL = (
    _P
    + """
SELECT CAST((year(rdate) - (SELECT min(year(rdate)) FROM p)) * 12 + month(rdate) AS INTEGER) AS month_no,
       avg("count") AS mean_count, avg(casual) AS mean_casual, avg(registered) AS mean_registered,
       avg(temp) AS mean_temp
FROM p GROUP BY 1
"""
)


def demand_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rentals and temperature by running month over the whole period."""
    base = parsed_readings(readings(spark, data_dir), ["count", "casual", "registered", "temp"])
    return timeseries.monthly_trend(
        base,
        "rdate",
        {"mean_count": "count", "mean_casual": "casual", "mean_registered": "registered", "mean_temp": "temp"},
    )


DEMAND_HISTOGRAM_SQL = (
    _U
    + """,
d AS (SELECT CAST("count" AS DOUBLE) AS x FROM u WHERE "count" IS NOT NULL),
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM d),
c AS (SELECT least(greatest(CAST(floor((x - lo) / ((hi - lo) / 10)) AS INTEGER) + 1, 1), 10) AS bin,
             count(*) AS n FROM d, b GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * (hi - lo) / 10 AS lower, lo + g.bin * (hi - lo) / 10 AS upper,
       coalesce(c.n, 0) AS n
FROM (SELECT unnest(range(1, 11)) AS bin) g CROSS JOIN b LEFT JOIN c ON g.bin = c.bin
"""
)


def demand_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of hourly rentals between the observed min and max."""
    u = unique_readings(readings(spark, data_dir), ["count"])
    return explore.histogram(u, "count", 10)


TEMP_KERNEL_DENSITY_SQL = (
    _U
    + """,
s AS (SELECT count(temp) AS n, min(temp) AS lo, max(temp) AS hi,
             stddev_samp(temp) * pow(count(temp), -0.2) AS h FROM u),
g AS (SELECT unnest(range(0, 200)) AS point_no)
SELECT CAST(point_no AS INTEGER) AS point_no, lo + point_no * (hi - lo) / 199 AS x,
       sum(exp(-pow((lo + point_no * (hi - lo) / 199 - temp) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS density
FROM g, s, u WHERE temp IS NOT NULL
GROUP BY point_no, lo, hi, n, h
"""
)


def temp_kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of temperature on 200 points (Scott's rule)."""
    u = unique_readings(readings(spark, data_dir), ["temp"])
    return explore.kernel_density(u, "temp", 200)


TRAIN_TEST_DISTRIBUTION_SQL = (
    _U
    + """,
a AS (SELECT 'train' AS source, temp FROM u UNION ALL SELECT 'test', temp FROM demand_test),
b AS (SELECT CASE WHEN min(temp) = max(temp) THEN min(temp) - 0.5 ELSE min(temp) END AS lo,
             CASE WHEN min(temp) = max(temp) THEN max(temp) + 0.5 ELSE max(temp) END AS hi FROM a),
c AS (SELECT source, least(greatest(CAST(floor((temp - lo) / ((hi - lo) / 10)) AS INTEGER) + 1, 1), 10) AS bin,
             count(*) AS n FROM a, b WHERE temp IS NOT NULL GROUP BY 1, 2),
t AS (SELECT source, count(*) AS rows FROM a GROUP BY 1),
g AS (SELECT s.source, CAST(r.bin AS INTEGER) AS bin FROM (VALUES ('train'), ('test')) s(source),
      (SELECT unnest(range(1, 11)) AS bin) r)
SELECT g.source, g.bin, coalesce(c.n, 0) AS n, coalesce(c.n, 0) / t.rows AS share
FROM g LEFT JOIN c ON g.source = c.source AND g.bin = c.bin JOIN t ON g.source = t.source
"""
)


def train_test_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature distribution of training and holdout readings on shared bins."""
    train = unique_readings(readings(spark, data_dir), ["temp"])
    test = holdout(spark, data_dir).select("temp")
    return explore.compare_distributions({"train": train, "test": test}, "temp", 10)


DEMAND_MEAN_BY_EACH_SQL = (
    _P
    + ", f AS (SELECT *, year(rdate) AS year, month(rdate) AS month, hour(rdate) AS hour, isodow(rdate) - 1 AS weekday FROM p) "
    + " UNION ALL ".join(
        f"SELECT '{d}' AS dimension, CAST({d} AS BIGINT) AS value, avg(\"count\") AS mean_count, count(*) AS n_rows FROM f GROUP BY {d}"
        for d in ["season", "weather", "year", "month", "hour", "weekday"]
    )
)


def demand_mean_by_each(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rentals by season, weather, year, month, hour and weekday in turn."""
    base = with_features(parsed_readings(readings(spark, data_dir), ["season", "weather", "holiday", "workingday", "count"]))
    out = explore.mean_by_each(base, ["season", "weather", "year", "month", "hour", "weekday"], "count")
    return out.select("dimension", "value", "mean_count", "n_rows")


DEMAND_SERIES_BY_WEATHER_SQL = (
    _P
    + """
SELECT CAST(hour(rdate) AS INTEGER) AS hour, weather, CAST(coalesce(sum("count"), 0) AS BIGINT) AS total_count,
       avg("count") AS mean_count
FROM p GROUP BY 1, 2
"""
)


def demand_series_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and mean rentals by hour of day, one series per weather code."""
    base = parsed_readings(readings(spark, data_dir), ["weather", "count"]).withColumn("hour", F.hour("rdate"))
    return explore.series_by_hue(base, "hour", "weather", "count")


DEMAND_MEAN_INTERVAL_SQL = (
    _P
    + """
SELECT CAST(month(rdate) AS INTEGER) AS month, count(*) AS n, avg("count") AS mean,
       CASE WHEN count(*) >= 2 THEN avg("count") - 1.959964 * stddev_samp("count") / sqrt(count(*)) END AS lower,
       CASE WHEN count(*) >= 2 THEN avg("count") + 1.959964 * stddev_samp("count") / sqrt(count(*)) END AS upper
FROM p WHERE "count" IS NOT NULL GROUP BY 1
"""
)


def demand_mean_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean rentals with a 95% normal-theory interval."""
    base = parsed_readings(readings(spark, data_dir), ["count"]).withColumn("month", F.month("rdate"))
    return explore.mean_with_interval(base, "month", "count")


DEMAND_MONTHLY_MEASURES_SQL = (
    _P
    + """
SELECT CAST(month(rdate) AS INTEGER) AS month, avg("count") AS mean_count, avg(temp) AS mean_temp,
       avg(humidity) AS mean_humidity, avg(windspeed) AS mean_windspeed
FROM p GROUP BY 1
"""
)


def demand_monthly_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean rentals beside mean temperature, humidity and wind speed."""
    base = parsed_readings(readings(spark, data_dir), ["count", "temp", "humidity", "windspeed"])
    return explore.compare_measures(
        base.withColumn("month", F.month("rdate")),
        "month",
        {"mean_count": "count", "mean_temp": "temp", "mean_humidity": "humidity", "mean_windspeed": "windspeed"},
    )


DEMAND_FACET_MEANS_SQL = (
    _U
    + f""",
t AS (SELECT weather, {_DAY_TYPE_SQL} AS day_type, casual, registered FROM u)
SELECT weather, day_type, 'casual' AS measure, avg(casual) AS mean_value FROM t WHERE day_type IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT weather, day_type, 'registered', avg(registered) FROM t WHERE day_type IS NOT NULL GROUP BY 1, 2
"""
)


def demand_facet_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean casual and registered rentals by weather and day type, as long rows."""
    u = unique_readings(readings(spark, data_dir), ["weather", "holiday", "workingday", "casual", "registered"])
    typed = u.withColumn("day_type", day_type(F.col("holiday"), F.col("workingday"))).where(
        F.col("day_type").isNotNull()
    )
    return explore.facet_means(typed, ["weather", "day_type"], ["casual", "registered"])


DEMAND_BOX_STATS_SQL = (
    _P
    + """,
d AS (SELECT CAST(hour(rdate) AS INTEGER) AS hour, "count" AS c FROM p WHERE "count" IS NOT NULL),
q AS (SELECT hour, quantile_cont(c, 0.25) AS q1, quantile_cont(c, 0.5) AS median,
             quantile_cont(c, 0.75) AS q3 FROM d GROUP BY hour)
SELECT q.hour, q1, median, q3,
       min(c) FILTER (WHERE c >= q1 - 1.5 * (q3 - q1) AND c <= q3 + 1.5 * (q3 - q1)) AS whisker_low,
       max(c) FILTER (WHERE c >= q1 - 1.5 * (q3 - q1) AND c <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE c < q1 - 1.5 * (q3 - q1) OR c > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM d JOIN q ON d.hour = q.hour GROUP BY q.hour, q1, median, q3
"""
)


def demand_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of hourly rentals for each hour of day."""
    base = parsed_readings(readings(spark, data_dir), ["count"]).withColumn("hour", F.hour("rdate"))
    out = explore.box_stats(base, "count", "hour", 1.5)
    return out.select("hour", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


DEMAND_IQR_OUTLIERS_SQL = (
    _U
    + """,
q AS (SELECT quantile_cont("count", 0.25) AS q1, quantile_cont("count", 0.75) AS q3 FROM u)
SELECT reading_id, "count" FROM u, q
WHERE "count" < q1 - 1.7 * (q3 - q1) OR "count" > q3 + 1.7 * (q3 - q1)
"""
)


def demand_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with rentals outside the interquartile fences with factor 1.7."""
    u = unique_readings(readings(spark, data_dir), ["count"])
    return explore.iqr_outliers(u, "count", 1.7).select("reading_id", "count")


def _corr_sql(cols: list[str], extra: str = "") -> str:
    parts = []
    for i in range(len(cols)):
        for j in range(i):
            a, b = cols[i], cols[j]
            r = (
                f'CASE WHEN regr_sxx("{a}", "{b}") * regr_syy("{a}", "{b}") > 0 THEN '
                f'regr_sxy("{a}", "{b}") / sqrt(regr_sxx("{a}", "{b}") * regr_syy("{a}", "{b}")) END'
            )
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {r} AS r{extra} FROM u")
    return _U + " " + " UNION ALL ".join(parts)


DEMAND_CORRELATION_MATRIX_SQL = _corr_sql(MEASURED)


def demand_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among the measured columns, strict lower triangle."""
    u = unique_readings(readings(spark, data_dir), MEASURED)
    return explore.correlation_matrix(u, MEASURED)


COLLINEAR_FEATURES = ["season", "holiday", "workingday", "weather", "temp", "atemp", "humidity", "windspeed"]

COLLINEAR_PAIRS_SQL = (
    "SELECT col_a, col_b, r, CASE WHEN abs(r) < 0.3 THEN 'weak' WHEN abs(r) <= 0.7 THEN 'moderate' "
    "WHEN abs(r) > 0.7 THEN 'strong' END AS grade, abs(r) > 0.9 AS drop_one FROM ("
    + _corr_sql(COLLINEAR_FEATURES)
    + ")"
)


def collinear_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature pairs graded by |r|, flagging pairs too collinear to keep both."""
    u = unique_readings(readings(spark, data_dir), COLLINEAR_FEATURES)
    return explore.collinear_pairs(u, COLLINEAR_FEATURES, 0.9)


DEMAND_SCATTER_DENSITY_SQL = (
    _U
    + """,
d AS (SELECT temp AS x, CAST("count" AS DOUBLE) AS y FROM u WHERE "count" IS NOT NULL AND temp IS NOT NULL),
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS xlo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS xhi,
             CASE WHEN min(y) = max(y) THEN min(y) - 0.5 ELSE min(y) END AS ylo,
             CASE WHEN min(y) = max(y) THEN max(y) + 0.5 ELSE max(y) END AS yhi FROM d)
SELECT least(greatest(CAST(floor((x - xlo) / ((xhi - xlo) / 20)) AS INTEGER) + 1, 1), 20) AS temp_bin,
       least(greatest(CAST(floor((y - ylo) / ((yhi - ylo) / 20)) AS INTEGER) + 1, 1), 20) AS count_bin,
       count(*) AS n
FROM d, b GROUP BY 1, 2
"""
)


def demand_scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature against rentals as counts on a 20 by 20 grid."""
    u = unique_readings(readings(spark, data_dir), ["temp", "count"])
    return explore.scatter_density(u, "temp", "count", 20, "temp_bin", "count_bin")


DEMAND_SEGMENT_PROFILE_SQL = (
    _P
    + """
SELECT season, CAST(hour(rdate) AS INTEGER) AS hour, avg(casual) AS mean_casual, avg(registered) AS mean_registered,
       avg("count") AS mean_count, count(*) AS n_rows
FROM p GROUP BY 1, 2
"""
)


def demand_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rentals by hour of day within each season, with the number of readings behind them."""
    base = parsed_readings(readings(spark, data_dir), ["season", "casual", "registered", "count"])
    means = [F.avg(c).alias(f"mean_{c}") for c in ("casual", "registered", "count")]
    return base.groupBy("season", F.hour("rdate").alias("hour")).agg(*means, F.count("*").alias("n_rows"))


DEMAND_SCATTER_BY_WEATHER_SQL = (
    _P
    + """,
b AS (SELECT CASE WHEN min("count") = max("count") THEN min("count") - 0.5 ELSE min("count") END::DOUBLE AS lo,
             CASE WHEN min("count") = max("count") THEN max("count") + 0.5 ELSE max("count") END::DOUBLE AS hi FROM p)
SELECT weather, CAST(hour(rdate) AS INTEGER) AS hour,
       CAST(least(floor(("count" - lo) * 20 / (hi - lo)) + 1, 20) AS INTEGER) AS count_bin, count(*) AS n
FROM p, b WHERE "count" IS NOT NULL GROUP BY 1, 2, 3
"""
)


def demand_scatter_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals against hour of day on a grid, one series per weather code, so that rare weather stays visible."""
    base = parsed_readings(readings(spark, data_dir), ["weather", "count"]).withColumn("hour", F.hour("rdate"))
    return explore.binned_counts(base, ["weather", "hour"], "count", 20, "count_bin")


def demand_auto_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of all measured columns in one pass, each with a number of bins that suits its spread."""
    u = unique_readings(readings(spark, data_dir), MEASURED)
    freq = explore.column_frequencies({"n": u}, MEASURED)
    bars = explore.column_histograms(freq, ["n"], whole=["humidity", "casual", "registered", "count"])
    return bars.withColumnRenamed("column_name", "measure")


DRIFT_FEATURES = [*COLLINEAR_FEATURES, "year", "month", "day", "hour"]


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far training and holdout readings lie apart in each model feature.

    The distance is the largest gap between the two cumulative distributions.
    The histograms behind it, on bins that both sides share, are written below
    the shared checkpoint folder.
    """
    sides = {
        side: with_features(parsed_readings(table, COLLINEAR_FEATURES)).select(*DRIFT_FEATURES)
        for side, table in (("train", readings(spark, data_dir)), ("test", holdout(spark, data_dir)))
    }
    freq = explore.column_frequencies(sides, DRIFT_FEATURES)
    explore.column_histograms(freq, ["train", "test"], bins=20).write.parquet(new_run_dir(spark, "feature-histograms"))
    names = spark.createDataFrame([(f,) for f in DRIFT_FEATURES], "column_name string")
    return names.join(explore.distribution_distance(freq, "train", "test"), "column_name", "left").select(
        F.col("column_name").alias("feature"),
        *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("n_train", "n_test")],
        "mean_train",
        "mean_test",
        "distance",
    )


DISTRICT_RENTALS_SQL = (
    _U
    + """
SELECT s.district, count(DISTINCT u.station_id) AS n_stations, count(*) AS n_readings,
       sum(u."count") AS total_count, avg(u."count") AS mean_count
FROM u JOIN stations s ON u.station_id = s.station_id
WHERE u."count" IS NOT NULL GROUP BY s.district
"""
)


def district_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals per district, joining readings to the station master data.

    Readings are first reduced to one row per station (pre-aggregation), so
    the join with the station table moves one row per station, not one per
    reading.
    """
    u = unique_readings(readings(spark, data_dir), ["station_id", "count"]).where(F.col("count").isNotNull())
    per_station = u.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("count").alias("_total")
    )
    joined = per_station.join(stations(spark, data_dir).select("station_id", "district"), "station_id")
    return joined.groupBy("district").agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.sum("_n").alias("n_readings"),
        F.sum("_total").alias("total_count"),
        (F.sum("_total") / F.sum("_n")).alias("mean_count"),
    )


# User row function for the day type, written as a user would write it.
def day_type_of(holiday, workingday) -> int:
    """0 working day, 1 weekend, 2 holiday; 2 for any other pair."""
    if holiday == 0 and workingday == 1:
        return 0
    if holiday == 0 and workingday == 0:
        return 1
    return 2


DEMAND_DAY_TYPE_ROWWISE_SQL = (
    _U
    + """
SELECT reading_id, CAST(CASE WHEN holiday = 0 AND workingday = 1 THEN 0
                              WHEN holiday = 0 AND workingday = 0 THEN 1 ELSE 2 END AS INTEGER) AS day_type
FROM u
"""
)


def demand_day_type_rowwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day type from a Python row function, called once per combination of flags."""
    u = unique_readings(readings(spark, data_dir), ["holiday", "workingday"])
    return apply_rows_once(u, day_type_of, ["holiday", "workingday"], "int", "day_type").select("reading_id", "day_type")


def monthly_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean rentals with a 95% percentile-bootstrap interval (1,000 replicates)."""
    base = parsed_readings(readings(spark, data_dir), ["count"]).withColumn("month", F.month("rdate"))
    return explore.bootstrap_interval(base, "month", "count", replicates=1000, level=0.95)
