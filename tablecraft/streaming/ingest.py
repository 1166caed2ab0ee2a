"""Restartable streaming ingest of readings and streaming hourly totals.

Readings land as Parquet files in a folder; ``readings_stream`` reads them
with Structured Streaming (declared schema, a bounded number of files per
micro-batch).  Two sinks are offered, both ``foreachBatch`` writers with a
checkpoint location, so a stopped query resumes from its last committed
offsets:

``start_incremental_load``
    validates each micro-batch with the batch rules, drops copies inside the
    batch and anti-joins it against the readings already published, then
    appends the new valid readings to the clean table (partitioned by year
    and month) and the new rejects to the quarantine table.  The anti-join
    reads only the ``reading_id`` column of the partitions the batch
    touches, so a copy arriving weeks late is still recognised without
    keeping every id ever seen in streaming state.  Replaying a batch after
    a crash writes nothing twice, for the same reason.

``start_hourly_totals``
    keeps a table of reading ids already counted (partitioned by the month
    of the reading hour and by micro-batch) and a table of per-batch increments per hour.  Each batch
    counts only ids unseen in earlier batches and overwrites its own
    partitions, so a replayed batch replaces rather than adds.  The totals
    are the increments summed per hour (``hourly_totals``).

No reading is ever dropped for being late: there is no watermark, because
the validity of a copy does not depend on when it arrives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from tablecraft.functions.calendar import hour_start
from tablecraft.plans.readings import CLEAN_COLUMNS, reading_hour, unique_by_month, validate
from tablecraft.sources.tables import READINGS_SCHEMA

_CLEAN_LAYOUT = [*CLEAN_COLUMNS, "year", "month"]


def readings_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream of raw readings from Parquet files landing in ``landing_dir``."""
    return (
        spark.readStream.schema(READINGS_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # Only a table that was never written counts as empty.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _month_key(year: Column, month: Column) -> Column:
    return year * 100 + month


def load_batch(batch: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Publish the new readings of one micro-batch (see the module notes).

    Only the ids in the (year, month) partitions the batch touches are read
    from the published table: the semi-join on the partition columns lets
    dynamic partition pruning skip the others.  Which ids were published
    before is worked out from the ids alone; they are few, so whole readings
    are shuffled only once, to drop copies and size the files.
    """
    spark = batch.sparkSession
    checked = validate(batch)
    valid = (
        checked.where(F.col("reason").isNull())
        .withColumn("year", F.year("rdate"))
        .withColumn("month", F.month("rdate"))
        .select(*_CLEAN_LAYOUT)
    )
    rejected = checked.where(F.col("reason").isNotNull()).select(
        "reading_id", F.col("datetime").alias("raw_datetime"), "reason"
    )
    published, seen = _existing(spark, clean_path), None
    if published is not None:
        touched = valid.select("year", "month").distinct()
        known = published.select("reading_id", "year", "month").join(touched, ["year", "month"], "left_semi")
        seen = valid.select("reading_id").join(known, "reading_id", "left_semi").distinct().persist()
        seen.count()  # once it is held, its size tells whether it can be broadcast
        valid = valid.join(seen, "reading_id", "left_anti")
    quarantined = _existing(spark, quarantine_path)
    if quarantined is not None:
        rejected = rejected.join(quarantined.select("reading_id"), "reading_id", "left_anti")
    months = ["year", "month"]
    unique_by_month(valid, months).write.mode("append").partitionBy(*months).parquet(clean_path)
    rejected.distinct().write.mode("append").parquet(quarantine_path)
    if seen is not None:
        seen.unpersist()


def start_incremental_load(
    stream: DataFrame,
    clean_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming ingest; returns the running query."""
    writer = (
        stream.writeStream.foreachBatch(lambda batch, _epoch: load_batch(batch, clean_path, quarantine_path))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_loaded(spark: SparkSession, clean_path: str) -> DataFrame:
    """The clean table built by the streaming ingest, in the batch layout."""
    return spark.read.option("basePath", clean_path).parquet(clean_path).select(*CLEAN_COLUMNS)


def totals_batch(batch: DataFrame, epoch: int, state_path: str) -> None:
    """Count one micro-batch's new readings per hour (see the module notes)."""
    spark = batch.sparkSession
    parsed = (
        batch.select("reading_id", reading_hour().alias("_rdate"), "count", "casual", "registered")
        .where(F.col("_rdate").isNotNull())
        .distinct()
        .select(
            "reading_id",
            hour_start(F.col("_rdate")).alias("hour_start"),
            _month_key(F.year("_rdate"), F.month("_rdate")).alias("reading_month"),
            "count",
            "casual",
            "registered",
        )
    )
    seen_path, inc_path = f"{state_path}/seen", f"{state_path}/increments"
    seen = _existing(spark, seen_path)
    fresh = parsed
    if seen is not None:
        months = parsed.select("reading_month").distinct()
        earlier = seen.where(F.col("epoch") < epoch).join(months, "reading_month", "left_semi")
        fresh = parsed.join(earlier.select("reading_id"), "reading_id", "left_anti")
    fresh = fresh.persist()
    increments = fresh.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total_count"),
        F.coalesce(F.sum("casual"), F.lit(0)).cast("long").alias("total_casual"),
        F.coalesce(F.sum("registered"), F.lit(0)).cast("long").alias("total_registered"),
    )
    (
        increments.withColumn("epoch", F.lit(epoch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("epoch")
        .parquet(inc_path)
    )
    (
        fresh.select("reading_id", "reading_month", F.lit(epoch).alias("epoch"))
        .hint("rebalance", "reading_month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("reading_month", "epoch")
        .parquet(seen_path)
    )
    fresh.unpersist()


def start_hourly_totals(
    stream: DataFrame, state_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Start the streaming hourly totals; returns the running query."""
    writer = stream.writeStream.foreachBatch(lambda batch, epoch: totals_batch(batch, epoch, state_path)).option(
        "checkpointLocation", checkpoint_path
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_totals(spark: SparkSession, state_path: str) -> DataFrame:
    """Current city-wide totals per hour: the increments summed."""
    inc = spark.read.parquet(f"{state_path}/increments")
    return inc.groupBy("hour_start").agg(
        F.sum("n_readings").cast("long").alias("n_readings"),
        F.sum("total_count").cast("long").alias("total_count"),
        F.sum("total_casual").cast("long").alias("total_casual"),
        F.sum("total_registered").cast("long").alias("total_registered"),
    )
