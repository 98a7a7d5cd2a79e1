"""Data-quality profiling and cleaning jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.functions.columns import round_half_up
from cellwatch.operators import quality as Q
from cellwatch.session import job_dir, saved
from cellwatch.sources.schemas import NUMERIC_COLUMNS, TELEMETRY_COLUMNS
from cellwatch.sources.sinks import write_parquet
from cellwatch.sources.tables import load_readings, nulls_for_nan, read_table, readings
from cellwatch.sources.tables import READINGS_CTE_SQL as _R


def _raw_unique(spark, data_dir):
    """One row per reading_id with NaN kept (for comparisons where NaN equals NaN)."""
    return read_table(spark, data_dir, "telemetry").dropDuplicates(["reading_id"])


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    prof = Q.missing_profile(_raw_unique(spark, data_dir))
    return prof.withColumn("null_percentage", round_half_up("null_percentage", 2))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_summary(_raw_unique(spark, data_dir))


def iqr_outlier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.iqr_profile(load_readings(spark, data_dir, NUMERIC_COLUMNS))


def time_gap_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.time_gaps(load_readings(spark, data_dir, ["timestamp", "vehicle_id"]))


def quality_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    unique = saved(_raw_unique(spark, data_dir))
    return Q.quality_summary(nulls_for_nan(unique), unique)


def data_quality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-column profile, written together with the one-row summary and grade."""
    root = out_dir or job_dir(spark, "data_quality_report")
    unique = saved(_raw_unique(spark, data_dir))
    report = Q.quality_report(nulls_for_nan(unique))
    path = write_parquet(spark, report, "data_quality_report", f"{root}/profile")
    write_parquet(spark, Q.quality_summary(nulls_for_nan(unique), unique), "data_quality_report", f"{root}/summary")
    return spark.read.parquet(path)


def deduplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.deduplicate(_raw_unique(spark, data_dir)).select(*TELEMETRY_COLUMNS)


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.median_impute(load_readings(spark, data_dir, NUMERIC_COLUMNS)).select("reading_id", *NUMERIC_COLUMNS)


def mode_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.mode_impute(load_readings(spark, data_dir, ["vehicle_id", "vehicle_type"]))


def winsorise_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.winsorise(load_readings(spark, data_dir, Q.WINSORISED)).select("reading_id", *Q.WINSORISED)


def clamp_soh(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.clamp_soh(load_readings(spark, data_dir, ["soh"])).select("reading_id", "soh")


def telemetry_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned copy of telemetry, written to a new folder; the raw table is only read."""
    cleaned = Q.clean(readings(read_table(spark, data_dir, "telemetry"))).select(*TELEMETRY_COLUMNS)
    path = write_parquet(spark, cleaned, "telemetry_clean", out_dir)
    return spark.read.parquet(path)


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("F", "Q", "DataFrame", "SparkSession")]


# ---- reference SQL (DuckDB) for the query checks ------------------------------------------

DUPLICATE_COUNT_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM telemetry),
 g AS (SELECT count(*) AS c FROM r GROUP BY "timestamp", vehicle_id, vehicle_type, soh, voltage, "current", power,
         temperature, humidity, internal_resistance, cycle_count, depth_of_discharge, energy_consumed,
         battery_capacity, age_days)
SELECT CAST(sum(c) AS BIGINT) AS total_rows, count(*) AS distinct_rows, CAST(sum(c) - count(*) AS BIGINT) AS duplicate_rows,
  100.0 * (sum(c) - count(*)) / sum(c) AS duplicate_percentage
FROM g
"""

TIME_GAP_COUNT_SQL = _R + """
, i AS (SELECT vehicle_id, (epoch_us("timestamp") - epoch_us(lag("timestamp") OVER
          (PARTITION BY vehicle_id ORDER BY "timestamp", reading_id))) / 1e6 AS iv FROM readings),
 m AS (SELECT vehicle_id, count(*) AS readings, count(iv) AS intervals, quantile_cont(iv, 0.5) AS med
       FROM i GROUP BY vehicle_id)
SELECT m.vehicle_id, m.readings, m.intervals, m.med AS median_interval_seconds,
  CAST(count(*) FILTER (WHERE i.iv > 2 * m.med) AS BIGINT) AS gaps
FROM m JOIN i USING (vehicle_id) GROUP BY ALL
"""

CLAMP_SOH_SQL = _R + """
SELECT reading_id, CASE WHEN soh IS NULL THEN NULL ELSE least(greatest(soh, 70), 100) END AS soh FROM readings
"""

_NUMERIC = ["soh", "voltage", '"current"', "power", "temperature", "humidity", "internal_resistance", "cycle_count",
            "depth_of_discharge", "energy_consumed", "battery_capacity", "age_days"]

MEDIAN_IMPUTE_SQL = _R + """
, m AS (SELECT """ + ", ".join(f"quantile_cont({c}, 0.5) AS m_{c.strip(chr(34))}" for c in _NUMERIC) + """ FROM readings)
SELECT reading_id, """ + ", ".join(
    (f"CAST(coalesce({c}, round(CAST(m_{c} AS DECIMAL(38, 9)), 0)) AS INTEGER) AS {c}" if c in ("cycle_count", "age_days")
     else f"coalesce({c}, m_{c.strip(chr(34))}) AS {c}") for c in _NUMERIC) + """
FROM readings, m
"""

IQR_OUTLIER_PROFILE_SQL = _R + """
, q AS (""" + "\nUNION ALL ".join(
    f"SELECT '{c.strip(chr(34))}' AS column_name, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM readings"
    for c in _NUMERIC) + """),
 b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound FROM q),
 c AS (""" + "\nUNION ALL ".join(
    f"SELECT '{c.strip(chr(34))}' AS column_name, count(*) FILTER (WHERE {c} < b.lower_bound OR {c} > b.upper_bound) AS n"
    f" FROM readings, b WHERE b.column_name = '{c.strip(chr(34))}'" for c in _NUMERIC) + """)
SELECT b.column_name, q1, q3, lower_bound, upper_bound, CAST(c.n AS BIGINT) AS outlier_count,
  CAST(round(CAST(100.0 * c.n / (SELECT count(*) FROM readings) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS outlier_percentage
FROM b JOIN c USING (column_name)
"""

WINSORISE_READINGS_SQL = _R + """
, p AS (SELECT """ + ", ".join(f"quantile_cont({c}, 0.01) AS lo_{c.strip(chr(34))}, quantile_cont({c}, 0.99) AS hi_{c.strip(chr(34))}"
                          for c in ["soh", "voltage", '"current"', "power", "temperature"]) + """ FROM readings)
SELECT reading_id, """ + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL ELSE least(greatest({c}, lo_{c.strip(chr(34))}), hi_{c.strip(chr(34))}) END AS {c}"
    for c in ["soh", "voltage", '"current"', "power", "temperature"]) + """
FROM readings, p
"""

MODE_IMPUTE_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) reading_id, vehicle_id, vehicle_type FROM telemetry),
 mi AS (SELECT vehicle_id AS v FROM r WHERE vehicle_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
 mt AS (SELECT vehicle_type AS v FROM r WHERE vehicle_type IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1)
SELECT reading_id, coalesce(vehicle_id, (SELECT v FROM mi)) AS vehicle_id,
  coalesce(vehicle_type, (SELECT v FROM mt)) AS vehicle_type
FROM r
"""

_READING_COLS = ['"timestamp"', "vehicle_id", "vehicle_type", "soh", "voltage", '"current"', "power", "temperature",
                 "humidity", "internal_resistance", "cycle_count", "depth_of_discharge", "energy_consumed",
                 "battery_capacity", "age_days"]
_TYPES = {'"timestamp"': "timestamp_ntz", "vehicle_id": "string", "vehicle_type": "string", "cycle_count": "int",
          "age_days": "int"}

MISSING_VALUE_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM telemetry)
""" + "\nUNION ALL\n".join(
    f"SELECT '{c.strip(chr(34))}' AS column_name, '{_TYPES.get(c, 'double')}' AS data_type, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL" + (f" OR isnan({c})" if c not in _TYPES else "") + ") AS BIGINT) AS null_count, "
    f"CAST(round(CAST(100.0 * count(*) FILTER (WHERE {c} IS NULL" + (f" OR isnan({c})" if c not in _TYPES else "")
    + ") / count(*) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS null_percentage FROM r" for c in _READING_COLS)

DEDUPLICATE_READINGS_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM telemetry)
SELECT DISTINCT ON (""" + ", ".join(_READING_COLS) + """) *
FROM r ORDER BY """ + ", ".join(_READING_COLS) + """, reading_id
"""
