"""Readers for the Parquet tables of the bike-demand and staff data sets.

Every table has a declared schema.  Reading with it, rather than trusting
whatever a file says, means a file with a drifted column type fails loudly at
the scan instead of producing wrong answers further down.  Parquet scans keep
predicate pushdown and column pruning, so callers should select and filter
as early as they like; Catalyst pushes both into the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw hourly readings as delivered by the station counters.
READINGS_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("counter_no", T.IntegerType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("holiday", T.IntegerType()),
        T.StructField("workingday", T.IntegerType()),
        T.StructField("weather", T.IntegerType()),
        T.StructField("temp", T.DoubleType()),
        T.StructField("atemp", T.DoubleType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("windspeed", T.DoubleType()),
        T.StructField("casual", T.IntegerType()),
        T.StructField("registered", T.IntegerType()),
        T.StructField("count", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# Feature-only holdout readings: the readings schema up to windspeed.
HOLDOUT_SCHEMA = T.StructType(READINGS_SCHEMA.fields[:12])

CORRECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("correction_id", T.LongType()),
        T.StructField("reading_id", T.LongType()),
        T.StructField("casual", T.IntegerType()),
        T.StructField("registered", T.IntegerType()),
        T.StructField("count", T.IntegerType()),
        T.StructField("corrected_at", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
    ]
)

STATIONS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

EMPLOYEES_SCHEMA = T.StructType(
    [
        T.StructField("empno", T.LongType()),
        T.StructField("ename", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("mgr", T.LongType()),
        T.StructField("hiredate", T.StringType()),
        T.StructField("sal", T.IntegerType()),
        T.StructField("comm", T.IntegerType()),
        T.StructField("deptno", T.IntegerType()),
    ]
)

DEPARTMENTS_SCHEMA = T.StructType(
    [
        T.StructField("deptno", T.IntegerType()),
        T.StructField("dname", T.StringType()),
        T.StructField("loc", T.StringType()),
    ]
)

# Staff lent by an agency: the register's columns, some with other types.
AGENCY_SCHEMA = T.StructType(
    [
        *EMPLOYEES_SCHEMA.fields[:3],
        T.StructField("mgr", T.StringType()),
        T.StructField("hiredate", T.DateType()),
        T.StructField("sal", T.StringType()),
        T.StructField("comm", T.StringType()),
        T.StructField("deptno", T.StringType()),
    ]
)

# Rentals observed in the holdout hours.
OBSERVED_SCHEMA = T.StructType([READINGS_SCHEMA["reading_id"], *READINGS_SCHEMA.fields[12:15]])

SCHEMAS = {
    "hourly_demand": READINGS_SCHEMA,
    "demand_test": HOLDOUT_SCHEMA,
    "demand_corrections": CORRECTIONS_SCHEMA,
    "stations": STATIONS_SCHEMA,
    "employees": EMPLOYEES_SCHEMA,
    "departments": DEPARTMENTS_SCHEMA,
    "employees_update": EMPLOYEES_SCHEMA,
    "agency_staff": AGENCY_SCHEMA,
    "demand_test_counts": OBSERVED_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hourly_demand")


def holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "demand_test")


def corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "demand_corrections")


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations")


def employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees")


def departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "departments")
