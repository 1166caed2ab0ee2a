"""Station reports: coverage of the counters, and daily rentals brought up to date.

Both reduce readings to one row per station (and day) before anything is
joined, so the busiest station costs no more there than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.reshape import concat_rows_outer
from tablecraft.plans.readings import (
    latest_valid_corrections,
    reading_hour,
    tasks_for,
    unique_readings,
    valid_readings,
    validate,
)
from tablecraft.session import ensure_checkpoint_dir, new_run_dir
from tablecraft.sources.tables import corrections, holdout, readings, stations

STATION_COVERAGE_SQL = """
WITH u AS (SELECT DISTINCT ON (reading_id) reading_id, station_id, datetime FROM hourly_demand),
a AS (SELECT station_id, count(*) AS n, min(try_strptime(trim(datetime), '%Y-%m-%d %H:%M:%S')) AS f,
             max(try_strptime(trim(datetime), '%Y-%m-%d %H:%M:%S')) AS l FROM u GROUP BY 1),
b AS (SELECT station_id, count(DISTINCT reading_id) AS n, min(try_strptime(trim(datetime), '%Y-%m-%d %H:%M:%S')) AS f,
             max(try_strptime(trim(datetime), '%Y-%m-%d %H:%M:%S')) AS l FROM demand_test GROUP BY 1),
c AS (SELECT station_id, count(*) AS n FROM demand_corrections JOIN u USING (reading_id) GROUP BY 1),
ids AS (SELECT station_id FROM stations UNION SELECT station_id FROM a UNION SELECT station_id FROM b)
SELECT ids.station_id, s.district, s.capacity, coalesce(a.n, 0) AS train_readings, a.f AS train_first, a.l AS train_last,
       coalesce(b.n, 0) AS test_readings, b.f AS test_first, b.l AS test_last, coalesce(c.n, 0) AS corrections
FROM ids LEFT JOIN stations s USING (station_id) LEFT JOIN a USING (station_id) LEFT JOIN b USING (station_id)
LEFT JOIN c USING (station_id)
"""


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master data, training, holdout and correction figures of every station side by side."""
    recounts = corrections(spark, data_dir).groupBy("reading_id").agg(F.count("*").alias("_recounts"))
    sides = {
        "train": unique_readings(readings(spark, data_dir), ["station_id", "datetime"]).join(recounts, "reading_id", "left"),
        "test": unique_readings(holdout(spark, data_dir), ["station_id", "datetime"]).withColumn("_recounts", F.lit(0)),
    }
    parts = [stations(spark, data_dir).select("station_id", "district", "capacity")]
    for side, rows in sides.items():
        parts.append(
            rows.groupBy("station_id").agg(
                F.count("*").alias(f"{side}_readings"),
                F.min(reading_hour()).alias(f"{side}_first"),
                F.max(reading_hour()).alias(f"{side}_last"),
                F.sum("_recounts").alias("corrections"),
            )
        )
    # Stacked and grouped rather than joined: a station may be missing in any part.
    texts = ["district", "capacity", "train_first", "train_last", "test_first", "test_last"]
    counts = ["train_readings", "test_readings", "corrections"]
    return (
        concat_rows_outer(parts)
        .groupBy("station_id")
        .agg(
            *[F.max(c).alias(c) for c in texts],
            *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts],
        )
        .select(
            "station_id", "district", "capacity", "train_readings", "train_first", "train_last",
            "test_readings", "test_first", "test_last", "corrections",
        )
    )


STATION_DAILY_RESTATEMENT_SQL = """
WITH k AS (
  SELECT reading_id, station_id, "count" AS n, try_strptime(trim(datetime), '%Y-%m-%d %H:%M:%S') AS rdate
  FROM (SELECT DISTINCT ON (reading_id) * FROM hourly_demand)
  WHERE season BETWEEN 1 AND 4 AND weather BETWEEN 1 AND 4
    AND ((holiday = 0 AND workingday IN (0, 1)) OR (holiday = 1 AND workingday = 0))
    AND (humidity IS NULL OR humidity BETWEEN 0 AND 100) AND casual >= 0 AND registered >= 0
    AND "count" = casual + registered),
c AS (SELECT DISTINCT ON (reading_id) reading_id, "count" AS m FROM demand_corrections
      WHERE "count" = casual + registered ORDER BY reading_id, corrected_at DESC, correction_id DESC)
SELECT station_id, CAST(rdate AS DATE) AS day, count(*) AS n_readings, CAST(sum(n) AS BIGINT) AS published,
       CAST(sum(coalesce(m, n)) AS BIGINT) AS corrected, count(m) AS n_corrected, sum(n) <> sum(coalesce(m, n)) AS restated
FROM k LEFT JOIN c USING (reading_id) WHERE rdate IS NOT NULL GROUP BY 1, 2
"""


def station_daily_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily rentals per station, then bring them up to date with the late recounts.

    The update adds, per station and day, what the latest valid correction of
    each reading changes; the readings are not summed again.
    """
    ensure_checkpoint_dir(spark)
    clean = valid_readings(readings(spark, data_dir)).select(
        "reading_id", "station_id", F.to_date("rdate").alias("day"), F.col("count").alias("delivered")
    ).checkpoint()
    path = new_run_dir(spark, "station-days")
    days = ["station_id", "day"]
    clean.groupBy(*days).agg(F.count("*").alias("n_readings"), F.sum("delivered").alias("published")).write.parquet(
        f"{path}/published"
    )
    changes = (
        clean.join(latest_valid_corrections(corrections(spark, data_dir)), "reading_id")
        .groupBy(*days)
        .agg(F.count("*").alias("n_corrected"), F.sum(F.col("count") - F.col("delivered")).alias("_change"))
    )
    corrected = F.col("published") + F.coalesce("_change", F.lit(0))
    spark.read.parquet(f"{path}/published").join(changes, days, "left").select(
        *days,
        "n_readings",
        "published",
        corrected.alias("corrected"),
        F.coalesce("n_corrected", F.lit(0)).cast("long").alias("n_corrected"),
        (corrected != F.col("published")).alias("restated"),
    ).write.parquet(f"{path}/restated")
    return spark.read.parquet(f"{path}/restated")


WEATHER_RENTAL_LOSS_SQL = """
WITH k AS (
  SELECT station_id, counter_no, season, holiday, workingday, weather, "count" AS n,
         try_strptime(trim(datetime), '%Y-%m-%d %H:%M:%S') AS t
  FROM (SELECT DISTINCT ON (reading_id) * FROM hourly_demand)
  WHERE season BETWEEN 1 AND 4 AND weather BETWEEN 1 AND 4
    AND ((holiday = 0 AND workingday IN (0, 1)) OR (holiday = 1 AND workingday = 0))
    AND (humidity IS NULL OR humidity BETWEEN 0 AND 100) AND casual >= 0 AND registered >= 0
    AND "count" = casual + registered),
v AS (SELECT *, year(t) AS y, hour(t) AS h FROM k WHERE t IS NOT NULL),
c AS (SELECT station_id, counter_no, y, season, holiday, workingday, h, avg(n) AS usual
      FROM v WHERE weather = 1 GROUP BY ALL)
SELECT weather, count(*) AS n_readings, count(usual) AS n_compared,
       coalesce(sum(n) FILTER (usual IS NOT NULL), 0)::BIGINT AS actual, coalesce(sum(usual), 0) AS expected,
       1 - coalesce(sum(n) FILTER (usual IS NOT NULL), 0) / nullif(sum(usual), 0) AS loss
FROM v LEFT JOIN c USING (station_id, counter_no, y, season, holiday, workingday, h)
WHERE weather <> 1 GROUP BY weather
"""


def weather_rental_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rentals that each kind of bad weather costs.

    Every reading in bad weather is held against the mean of clear readings of
    the same counter, year, season, day type and hour.  Readings are dealt out
    by these cells.  Copies agree in their cell too, so one shuffle is enough
    to drop them, to add up each cell per weather and to compare its sums.
    There are more cells the more counters there are, and no task gets more
    of them: their number of tasks grows with the readings.
    """
    cell = ["station_id", "counter_no", "year", "season", "holiday", "workingday", "hour"]
    raw = readings(spark, data_dir)
    tasks = tasks_for(raw, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sums = (
        validate(raw)
        .where(F.col("reason").isNull())
        .withColumns({"year": F.year("rdate"), "hour": F.hour("rdate")})
        .select("reading_id", *cell, "weather", "count")
        .repartition(tasks, *cell)
        .distinct()
        .groupBy(*cell, "weather")
        .agg(F.count("*").alias("n"), F.sum("count").alias("total"))
    )
    per_weather = F.collect_list(F.struct("weather", "n", "total"))
    clear = F.max(F.when(F.col("weather") == 1, F.col("total") / F.col("n")))
    return (
        sums.groupBy(*cell)
        .agg(clear.alias("usual"), per_weather.alias("kinds"))
        .select("usual", F.inline("kinds"))
        .where("weather != 1")
        .groupBy("weather")
        .agg(
            F.sum("n").alias("n_readings"),
            F.coalesce(F.sum(F.when(F.col("usual").isNotNull(), F.col("n"))), F.lit(0)).alias("n_compared"),
            F.coalesce(F.sum(F.when(F.col("usual").isNotNull(), F.col("total"))), F.lit(0)).alias("actual"),
            F.coalesce(F.sum(F.col("usual") * F.col("n")), F.lit(0.0)).alias("expected"),
        )
        .withColumn("loss", F.when(F.col("expected") != 0, 1 - F.col("actual") / F.col("expected")))
    )
