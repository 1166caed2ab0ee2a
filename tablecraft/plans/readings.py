"""Cleaning, validation and publication of the hourly demand readings.

Raw readings arrive with re-delivered copies (identical rows sharing a
``reading_id``), untrimmed or unparseable hour text, impossible codes and
totals that disagree with their parts.  This module states those rules once
and every analysis builds on them:

* ``unique_readings``  -- one row per ``reading_id`` (copies are identical);
* ``parsed_readings``  -- unique readings whose hour text parses, with ``rdate``;
* ``rejection_reason`` -- the first validation rule a reading breaks;
* ``valid_readings``   -- unique readings that pass every rule.

De-duplication is one shuffle on ``reading_id`` and a hash aggregate behind it.
Callers pass the columns they need, so only those travel through it; the
hub station's tenth of all rows is split across reading ids like any other.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions.calendar import calendar_parts, hours_between, iso_week, parse_timestamp, weekday
from tablecraft.functions.rules import day_type
from tablecraft.session import new_run_dir
from tablecraft.sources.tables import corrections, readings

CLEAN_COLUMNS = [
    "reading_id",
    "station_id",
    "counter_no",
    "rdate",
    "season",
    "holiday",
    "workingday",
    "weather",
    "temp",
    "atemp",
    "humidity",
    "windspeed",
    "casual",
    "registered",
    "count",
    "loaded_at",
]

# Validation rules in the order they are checked; a reading is rejected for
# the first rule it breaks.
REJECT_REASONS = ["bad_datetime", "bad_code", "bad_range", "null_count", "count_mismatch"]

# Allowed (holiday, workingday) flag pairs.
FLAG_PAIRS = [(0, 1), (0, 0), (1, 0)]

#: Readings among which one task looks for copies; they take it some 300 MB.
ROWS_PER_TASK = 500_000


def reading_hour(col: str = "datetime") -> Column:
    """The reading's hour parsed from trimmed ``yyyy-MM-dd HH:mm:ss`` text, else NULL."""
    return parse_timestamp(F.col(col))


def tasks_for(rows: DataFrame, least: int) -> int:
    """Number of tasks, ``least`` or more, that leaves each about ``ROWS_PER_TASK`` rows at most.

    Parquet files state their row counts, so counting a table reads no values.
    """
    return max(least, math.ceil(rows.count() / ROWS_PER_TASK))


def unique_readings(raw: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per ``reading_id``; only ``cols`` (plus the id) are kept.

    Re-delivered readings are exact copies, so removing them is a
    ``distinct`` over the projected columns: a hash aggregate keyed on every
    column.  The rows are dealt out by id first.  Hardly any of them are
    copies, so a ``distinct`` straight on the scan would hold nearly every
    row of a file piece in one hash table, and a well-compressed piece has
    millions.  Behind the shuffle a table is as small as its partition, and
    there are more partitions the more readings there are.  Their number is
    stated because adaptive execution would merge them by their compressed
    size, again to millions of rows.
    Copies of one reading meet in one task, which keeps a single row of
    them.  (A ``dropDuplicates`` on the id alone would carry the hour text
    in a ``first`` buffer, which forces a sort-based aggregate.)
    """
    if cols is not None:
        keep = ["reading_id", *[c for c in cols if c != "reading_id"]]
        raw = raw.select(*keep)
    usual = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return raw.repartition(tasks_for(raw, usual), "reading_id").distinct()


def parsed_readings(raw: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Unique readings whose hour text parses, with the parsed hour as ``rdate``."""
    need = None if cols is None else ["datetime", *[c for c in cols if c not in ("datetime", "rdate")]]
    return (
        unique_readings(raw, need)
        .withColumn("rdate", reading_hour())
        .where(F.col("rdate").isNotNull())
    )


def _flags_ok() -> Column:
    ok = None
    for h, w in FLAG_PAIRS:
        term = (F.col("holiday") == h) & (F.col("workingday") == w)
        ok = term if ok is None else ok | term
    return ok


def rejection_reason(hour: Column) -> Column:
    """First validation rule broken by a reading, NULL for a valid one.

    ``hour`` is the parsed hour (NULL when the text does not parse).  A NULL
    in a checked column counts as breaking that rule.
    """
    def bad(ok: Column) -> Column:
        return ~F.coalesce(ok, F.lit(False))

    code_ok = F.col("season").between(1, 4) & F.col("weather").between(1, 4) & _flags_ok()
    range_ok = (
        (F.col("humidity").isNull() | F.col("humidity").between(0, 100))
        & (F.col("casual") >= 0)
        & (F.col("registered") >= 0)
    )
    return (
        F.when(hour.isNull(), F.lit("bad_datetime"))
        .when(bad(code_ok), F.lit("bad_code"))
        .when(bad(range_ok), F.lit("bad_range"))
        .when(F.col("count").isNull(), F.lit("null_count"))
        .when(F.col("count") != F.col("casual") + F.col("registered"), F.lit("count_mismatch"))
    )


def validate(raw: DataFrame) -> DataFrame:
    """Add ``rdate`` and ``reason`` (NULL when valid) to each row."""
    return raw.withColumn("rdate", reading_hour()).withColumn("reason", rejection_reason(F.col("rdate")))


def valid_readings(raw: DataFrame) -> DataFrame:
    """Unique readings passing every rule, in the clean-table layout."""
    return validate(unique_readings(raw)).where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def rejected_readings(raw: DataFrame) -> DataFrame:
    """Unique readings breaking a rule, with the raw hour text and the first reason."""
    return (
        validate(unique_readings(raw))
        .where(F.col("reason").isNotNull())
        .select("reading_id", F.col("datetime").alias("raw_datetime"), "reason")
    )


def with_features(df: DataFrame, ts: str = "rdate") -> DataFrame:
    """Calendar parts, weekday (Monday 0), ISO week and day type of each reading."""
    t = F.col(ts)
    return df.withColumns(
        {
            **calendar_parts(t),
            "weekday": weekday(t),
            "iso_week": iso_week(t),
            "day_type": day_type(F.col("holiday"), F.col("workingday")),
        }
    )


def unique_by_month(rows: DataFrame, months: Sequence[str]) -> DataFrame:
    """Each row once, dealt out and sorted for a table partitioned by ``months``.

    Copies agree in their month too, so the one shuffle that brings them
    together also gives each month a few right-sized files.  A large month is
    spread over several tasks by ``reading_id``, so that none sorts more rows
    the more readings there are.
    """
    keys = [*months, "reading_id"]
    tasks = tasks_for(rows, rows.sparkSession.sparkContext.defaultParallelism)
    same = Window.partitionBy(*keys, *[c for c in rows.columns if c not in keys]).orderBy("reading_id")
    numbered = rows.repartitionByRange(tasks, *keys).withColumn("_copy", F.row_number().over(same))
    return numbered.where(F.col("_copy") == 1).drop("_copy")


def publish_readings(raw: DataFrame, out_dir: str) -> tuple[str, str]:
    """Validate, de-duplicate and write the clean and quarantine tables.

    One job with a single shuffle writes every unique reading under
    ``out_dir/outcome=clean`` (partitioned by year and month of the hour) or
    ``out_dir/outcome=rejected``.  Returns the two table paths.  Writing into
    a new folder each run makes the job repeatable: the same input gives the
    same tables.
    """
    checked = validate(raw)
    staged = checked.select(
        *CLEAN_COLUMNS,
        F.col("datetime").alias("raw_datetime"),
        "reason",
        F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("rejected")).alias("outcome"),
        F.when(F.col("reason").isNull(), F.year("rdate")).alias("year"),
        F.when(F.col("reason").isNull(), F.month("rdate")).alias("month"),
    )
    months = ["outcome", "year", "month"]
    unique_by_month(staged, months).write.mode("errorifexists").partitionBy(*months).parquet(out_dir)
    return f"{out_dir}/outcome=clean", f"{out_dir}/outcome=rejected"


def read_clean(spark: SparkSession, clean_path: str) -> DataFrame:
    """The published clean table (year and month are partition columns)."""
    return spark.read.option("basePath", clean_path).parquet(clean_path)


def read_corrected(spark: SparkSession, clean_path: str) -> DataFrame:
    """The published clean table with ``correction_id``, NULL where no correction applied.

    Only months that held a corrected reading store the column, so the schema
    is merged over all files.
    """
    table = spark.read.option("basePath", clean_path).option("mergeSchema", True).parquet(clean_path)
    if "correction_id" in table.columns:
        return table
    return table.withColumn("correction_id", F.lit(None).cast("long"))


# ---------------------------------------------------------------------------
# Jobs over the raw readings table.


DEMAND_INGEST_SQL = """
WITH u AS (SELECT DISTINCT ON (reading_id) * FROM hourly_demand),
v AS (SELECT *, try_strptime(trim(datetime), '%Y-%m-%d %H:%M:%S') AS rdate FROM u)
SELECT reading_id, station_id, counter_no, rdate, season, holiday, workingday, weather, temp, atemp,
       humidity, windspeed, casual, registered, "count", loaded_at
FROM v
WHERE rdate IS NOT NULL AND season BETWEEN 1 AND 4 AND weather BETWEEN 1 AND 4
  AND ((holiday = 0 AND workingday = 1) OR (holiday = 0 AND workingday = 0) OR (holiday = 1 AND workingday = 0))
  AND (humidity IS NULL OR humidity BETWEEN 0 AND 100) AND casual >= 0 AND registered >= 0
  AND "count" IS NOT NULL AND "count" = casual + registered
"""


def demand_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean reading table and quarantine, and return the clean table.

    Reads the raw readings with the declared schema, validates every row,
    drops repeated deliveries and writes both tables below the shared
    checkpoint folder.
    """
    out = new_run_dir(spark, "demand-ingest")
    clean_path, _ = publish_readings(readings(spark, data_dir), out)
    return read_clean(spark, clean_path).select(*CLEAN_COLUMNS)


DEMAND_REJECTS_SQL = """
WITH u AS (SELECT DISTINCT ON (reading_id) * FROM hourly_demand),
v AS (SELECT *, try_strptime(trim(datetime), '%Y-%m-%d %H:%M:%S') AS rdate FROM u),
r AS (SELECT reading_id, datetime AS raw_datetime,
  CASE WHEN rdate IS NULL THEN 'bad_datetime'
       WHEN NOT coalesce(season BETWEEN 1 AND 4 AND weather BETWEEN 1 AND 4
            AND ((holiday = 0 AND workingday = 1) OR (holiday = 0 AND workingday = 0)
                 OR (holiday = 1 AND workingday = 0)), false) THEN 'bad_code'
       WHEN NOT coalesce((humidity IS NULL OR humidity BETWEEN 0 AND 100)
            AND casual >= 0 AND registered >= 0, false) THEN 'bad_range'
       WHEN "count" IS NULL THEN 'null_count'
       WHEN "count" <> casual + registered THEN 'count_mismatch' END AS reason
  FROM v)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def demand_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unique raw reading that fails validation, with the first rule broken."""
    return rejected_readings(readings(spark, data_dir))


DEMAND_FEATURES_SQL = """
WITH u AS (SELECT DISTINCT ON (reading_id) reading_id, datetime, holiday, workingday, "count" FROM hourly_demand),
v AS (SELECT *, try_strptime(trim(datetime), '%Y-%m-%d %H:%M:%S') AS rdate FROM u)
SELECT reading_id, rdate, CAST(year(rdate) AS INTEGER) AS year, CAST(month(rdate) AS INTEGER) AS month,
       CAST(day(rdate) AS INTEGER) AS day, CAST(hour(rdate) AS INTEGER) AS hour,
       CAST(isodow(rdate) - 1 AS INTEGER) AS weekday, CAST(weekofyear(rdate) AS INTEGER) AS iso_week,
       CAST(CASE WHEN holiday = 0 AND workingday = 1 THEN 0 WHEN holiday = 0 AND workingday = 0 THEN 1
                 WHEN holiday = 1 AND workingday = 0 THEN 2 END AS INTEGER) AS day_type,
       "count"
FROM v WHERE rdate IS NOT NULL
"""


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar features and day type for every unique reading with a valid hour."""
    base = parsed_readings(readings(spark, data_dir), ["holiday", "workingday", "count"])
    return with_features(base).select(
        "reading_id", "rdate", "year", "month", "day", "hour", "weekday", "iso_week", "day_type", "count"
    )


# ---------------------------------------------------------------------------
# Late corrections.


def latest_valid_corrections(corr: DataFrame) -> DataFrame:
    """Per reading, the valid correction with the latest time (then highest id).

    Valid means ``count = casual + registered``.  One aggregate with
    ``max_by``; no window, so a reading with many corrections costs nothing
    extra.
    """
    ok = F.coalesce(F.col("count") == F.col("casual") + F.col("registered"), F.lit(False))
    pick = F.max_by(
        F.struct("correction_id", "casual", "registered", "count"),
        F.struct("corrected_at", "correction_id"),
    )
    return (
        corr.where(ok)
        .groupBy("reading_id")
        .agg(pick.alias("_c"))
        .select("reading_id", "_c.correction_id", "_c.casual", "_c.registered", "_c.count")
    )


def invalid_corrections(corr: DataFrame) -> DataFrame:
    """Corrections whose count differs from casual + registered."""
    ok = F.coalesce(F.col("count") == F.col("casual") + F.col("registered"), F.lit(False))
    return corr.where(~ok)


def apply_corrections(spark: SparkSession, clean_path: str, corr: DataFrame, work_dir: str) -> dict[str, str]:
    """Upsert the latest valid correction of each reading into the clean table.

    Only the (year, month) partitions holding a corrected reading are
    rewritten: a dynamic partition overwrite writes their new contents aside
    and swaps them in when all are complete, so untouched partitions are never
    written.  Readings and their corrections meet in the shuffle that also
    sizes the files.  Corrections for unknown readings and invalid
    corrections are written as reports.  Applying the same corrections again
    leaves the table unchanged.  Returns the report paths.
    """
    clean = read_corrected(spark, clean_path)
    # Where the readings named by corrections lie, looked up once.
    named = corr.select("reading_id").distinct()
    places_path = f"{work_dir}/places"
    clean.select("reading_id", "year", "month").join(named, "reading_id").distinct().write.mode("errorifexists").parquet(
        places_path
    )
    places = spark.read.parquet(places_path)
    # Reports first: they need no more than these places.
    reports = {"unknown": f"{work_dir}/unknown-readings", "invalid": f"{work_dir}/invalid-corrections"}
    corr.join(places, "reading_id", "left_anti").write.mode("errorifexists").parquet(reports["unknown"])
    invalid_corrections(corr).write.mode("errorifexists").parquet(reports["invalid"])

    corrected = ["correction_id", "casual", "registered", "count"]
    months = ["year", "month"]
    changes = latest_valid_corrections(corr).join(places, "reading_id").select(
        "reading_id", *months, F.struct(*corrected).alias("_new"), F.lit(True).alias("_is_change")
    )
    affected = clean.join(changes.select(*months).distinct(), months, "left_semi").withColumn("_is_change", F.lit(False))
    same_reading = Window.partitionBy(*months, "reading_id")
    tasks = tasks_for(clean, spark.sparkContext.defaultParallelism)
    updated = (
        affected.unionByName(changes, allowMissingColumns=True)
        .repartitionByRange(tasks, *months, "reading_id")
        .withColumn("_new", F.max("_new").over(same_reading))
        .where(~F.col("_is_change"))
        .withColumns({c: F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)) for c in corrected})
    )
    (
        updated.select(*clean.columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*months)
        .parquet(clean_path)
    )
    return reports


DEMAND_APPLY_CORRECTIONS_SQL = """
WITH u AS (SELECT DISTINCT ON (reading_id) * FROM hourly_demand),
v AS (SELECT *, try_strptime(trim(datetime), '%Y-%m-%d %H:%M:%S') AS rdate FROM u),
clean AS (
  SELECT reading_id, casual, registered, "count" FROM v
  WHERE rdate IS NOT NULL AND season BETWEEN 1 AND 4 AND weather BETWEEN 1 AND 4
    AND ((holiday = 0 AND workingday = 1) OR (holiday = 0 AND workingday = 0) OR (holiday = 1 AND workingday = 0))
    AND (humidity IS NULL OR humidity BETWEEN 0 AND 100) AND casual >= 0 AND registered >= 0
    AND "count" IS NOT NULL AND "count" = casual + registered),
c AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY corrected_at DESC, correction_id DESC) AS rk
    FROM demand_corrections WHERE "count" = casual + registered)
  WHERE rk = 1)
SELECT k.reading_id,
       CASE WHEN c.correction_id IS NULL THEN k.casual ELSE c.casual END AS casual,
       CASE WHEN c.correction_id IS NULL THEN k.registered ELSE c.registered END AS registered,
       CASE WHEN c.correction_id IS NULL THEN k."count" ELSE c."count" END AS "count",
       c.correction_id
FROM clean k LEFT JOIN c ON k.reading_id = c.reading_id
"""


def demand_apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean table, upsert the late corrections, return the counts."""
    out = new_run_dir(spark, "demand-corrections")
    clean_path, _ = publish_readings(readings(spark, data_dir), f"{out}/readings")
    apply_corrections(spark, clean_path, corrections(spark, data_dir), f"{out}/work")
    return read_corrected(spark, clean_path).select("reading_id", "casual", "registered", "count", "correction_id")


# ---------------------------------------------------------------------------
# Simple per-reading jobs.

DEMAND_ALL_READINGS_SQL = """
SELECT reading_id, 'train' AS source, station_id, datetime, temp, "count", loaded_at FROM hourly_demand
UNION ALL
SELECT reading_id, 'test', station_id, datetime, temp, CAST(NULL AS INTEGER), CAST(NULL AS TIMESTAMP) FROM demand_test
"""


def demand_all_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and holdout readings stacked by column name, holdout gaps NULL."""
    from tablecraft.operators.reshape import concat_rows_outer
    from tablecraft.sources.tables import holdout

    cols = ["reading_id", "station_id", "datetime", "temp"]
    train = readings(spark, data_dir).select(*cols, "count", "loaded_at")
    test = holdout(spark, data_dir).select(*cols)
    return concat_rows_outer([train, test], "source", ["train", "test"]).select(
        "reading_id", "source", "station_id", "datetime", "temp", "count", "loaded_at"
    )


DEMAND_MELT_MEASURES_SQL = """
WITH u AS (SELECT DISTINCT ON (reading_id) reading_id, casual, registered FROM hourly_demand)
SELECT reading_id, 'casual' AS rider_type, casual AS rentals FROM u
UNION ALL SELECT reading_id, 'registered', registered FROM u
"""


def demand_melt_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casual and registered rentals folded into one long row each per reading."""
    from tablecraft.operators.reshape import melt

    u = unique_readings(readings(spark, data_dir), ["casual", "registered"])
    return melt(u, ["reading_id"], ["casual", "registered"], "rider_type", "rentals")


WEATHER_LABEL_DECODE_SQL = """
SELECT DISTINCT ON (reading_id) reading_id, weather,
  CASE weather WHEN 1 THEN 'clear' WHEN 2 THEN 'mist' WHEN 3 THEN 'light rain or snow'
               WHEN 4 THEN 'heavy rain or snow' END AS weather_label
FROM hourly_demand
"""


def weather_label_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather code labels for every unique reading (NULL for unknown codes)."""
    from tablecraft.functions.rules import WEATHER_LABELS, decode_values

    u = unique_readings(readings(spark, data_dir), ["weather"])
    return u.select("reading_id", "weather", decode_values(F.col("weather"), WEATHER_LABELS).alias("weather_label"))


DEMAND_INVARIANT_BREAKS_SQL = """
SELECT DISTINCT ON (reading_id) reading_id, casual, registered, "count" FROM hourly_demand
WHERE "count" IS NULL OR "count" <> casual + registered
"""


def demand_invariant_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique readings whose total is missing or differs from casual + registered."""
    from tablecraft.operators.select import check_invariant

    u = unique_readings(readings(spark, data_dir), ["casual", "registered", "count"])
    return check_invariant(u, F.col("count"), F.col("casual") + F.col("registered"), keep="breaks")


DEMAND_LATE_ARRIVALS_SQL = """
WITH v AS (SELECT * FROM (SELECT DISTINCT ON (reading_id) reading_id, datetime, loaded_at FROM hourly_demand)
           WHERE try_strptime(trim(datetime), '%Y-%m-%d %H:%M:%S') IS NOT NULL),
d AS (SELECT CAST(try_strptime(trim(datetime), '%Y-%m-%d %H:%M:%S') AS DATE) AS reading_date,
             epoch_us(loaded_at - try_strptime(trim(datetime), '%Y-%m-%d %H:%M:%S')) / 3600e6 AS delay
      FROM v)
SELECT reading_date, count(*) AS n_readings, count(*) FILTER (WHERE delay > 24) AS n_late,
       max(delay) AS max_delay_hours
FROM d GROUP BY reading_date
"""


def demand_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading day: readings, readings arriving over a day late, largest delay."""
    u = parsed_readings(readings(spark, data_dir), ["loaded_at"])
    delay = hours_between(F.col("loaded_at"), F.col("rdate"))
    return u.groupBy(F.to_date("rdate").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(delay > 24.0).alias("n_late"),
        F.max(delay).alias("max_delay_hours"),
    )
