"""Readers for the stored tables and the shared normalisation of readings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwatch.sources.schemas import TABLES, TELEMETRY_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def nan_to_null(column: str | Column) -> Column:
    """NaN becomes null; every other value, null included, is unchanged."""
    c = F.col(column) if isinstance(column, str) else column
    return F.nanvl(c, F.lit(None).cast("double"))


def nulls_for_nan(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every double column, keeping column order."""
    return df.select([
        nan_to_null(f.name).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
        for f in df.schema.fields
    ])


def readings(telemetry: DataFrame) -> DataFrame:
    """One row per reading_id with NaN as null.

    Rows sharing a reading_id are retried copies of one reading, so any copy
    stands for it. The deduplication shuffles on reading_id, a key with no hot
    values, so it spreads evenly however skewed the vehicles are.
    """
    return nulls_for_nan(telemetry).dropDuplicates(["reading_id"])


def load_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored telemetry, every column, NaN as null, repeated rows kept."""
    return nulls_for_nan(read_table(spark, data_dir, "telemetry").select(*TELEMETRY_COLUMNS))


def load_readings(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Deduplicated readings; ``columns`` prunes the scan to what a job needs."""
    df = read_table(spark, data_dir, "telemetry")
    if columns:
        keep = list(dict.fromkeys(["reading_id", *columns]))
        df = df.select(*keep)
    return readings(df)


def load_unique_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction log with rows sharing a prediction_id collapsed to one."""
    return nulls_for_nan(read_table(spark, data_dir, "prediction_log").drop("input_features")) \
        .dropDuplicates(["prediction_id"])


# Reference SQL (DuckDB dialect) for the readings view used by the query checks:
# one row per reading_id, NaN as NULL in every double column.
READINGS_CTE_SQL = """
WITH readings AS (
  SELECT DISTINCT ON (reading_id) reading_id, "timestamp", vehicle_id, vehicle_type,
    CASE WHEN isnan(soh) THEN NULL ELSE soh END AS soh,
    CASE WHEN isnan(voltage) THEN NULL ELSE voltage END AS voltage,
    CASE WHEN isnan("current") THEN NULL ELSE "current" END AS "current",
    CASE WHEN isnan(power) THEN NULL ELSE power END AS power,
    CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
    CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
    CASE WHEN isnan(internal_resistance) THEN NULL ELSE internal_resistance END AS internal_resistance,
    cycle_count,
    CASE WHEN isnan(depth_of_discharge) THEN NULL ELSE depth_of_discharge END AS depth_of_discharge,
    CASE WHEN isnan(energy_consumed) THEN NULL ELSE energy_consumed END AS energy_consumed,
    CASE WHEN isnan(battery_capacity) THEN NULL ELSE battery_capacity END AS battery_capacity,
    age_days, created_at
  FROM telemetry
)
"""

# DuckDB expression equal to ``norm_type``: trim white space, lower-case.
NORM_TYPE_SQL = "lower(trim(vehicle_type, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))"

# Reference SQL view of the latest per-vehicle snapshot over ``readings``.
SNAPSHOT_CTE_SQL = READINGS_CTE_SQL + """
, snapshot AS (
  SELECT vehicle_id, max("timestamp") AS "timestamp",
""" + ",\n".join(
    f"    arg_max({c}, struct_pack(t := \"timestamp\", r := reading_id)) FILTER (WHERE {c} IS NOT NULL) AS {c}"
    for c in ["vehicle_type", "soh", "voltage", '"current"', "power", "temperature", "humidity",
              "internal_resistance", "cycle_count", "depth_of_discharge", "energy_consumed", "battery_capacity",
              "age_days"]) + """
  FROM readings GROUP BY vehicle_id
)
"""

# Reference SQL view of the readings kept by ingest validation (see operators.ingest).
_WS = "chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
CLEAN_CTE_SQL = f"""
WITH clean AS (
  SELECT DISTINCT ON (reading_id) reading_id, "timestamp", vehicle_id,
    CASE WHEN lower(trim(vehicle_type, {_WS})) IN ('car', 'bus', 'truck', 'motorcycle')
         THEN lower(trim(vehicle_type, {_WS})) END AS vehicle_type,
    CASE WHEN isnan(soh) THEN NULL ELSE soh END AS soh,
    CASE WHEN isnan(voltage) THEN NULL ELSE voltage END AS voltage,
    CASE WHEN isnan("current") THEN NULL ELSE "current" END AS "current",
    CASE WHEN isnan(power) THEN NULL ELSE power END AS power,
    CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
    CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
    CASE WHEN isnan(internal_resistance) THEN NULL ELSE internal_resistance END AS internal_resistance,
    cycle_count,
    CASE WHEN isnan(depth_of_discharge) THEN NULL ELSE depth_of_discharge END AS depth_of_discharge,
    CASE WHEN isnan(energy_consumed) THEN NULL ELSE energy_consumed END AS energy_consumed,
    CASE WHEN isnan(battery_capacity) THEN NULL ELSE battery_capacity END AS battery_capacity,
    age_days, created_at
  FROM telemetry
  WHERE reading_id IS NOT NULL AND vehicle_id IS NOT NULL AND trim(vehicle_id, {_WS}) <> ''
    AND "timestamp" <= created_at + INTERVAL 1 HOUR AND "timestamp" >= created_at - INTERVAL 30 DAY
)
"""
