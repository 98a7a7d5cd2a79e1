"""Anomaly detection jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwatch.operators import anomalies as A
from cellwatch.sources.sinks import write_parquet
from cellwatch.session import job_dir, saved
from cellwatch.sources.tables import load_readings
from cellwatch.sources.tables import READINGS_CTE_SQL as _R

COLS = ["timestamp", "vehicle_id", "soh", "voltage", "current", "power", "temperature"]


def _readings(spark, data_dir):
    return load_readings(spark, data_dir, COLS)


def soh_drop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.soh_drops(_readings(spark, data_dir))


def temperature_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.temperature_extremes(_readings(spark, data_dir))


def voltage_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.voltage_anomalies(_readings(spark, data_dir))


def power_inconsistencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.power_inconsistencies(_readings(spark, data_dir))


def anomaly_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All four rules as one event table; the events and their severity counts are written.

    The events are written once and both outputs read the written copy, so the
    detection runs a single time and its lineage is cut.
    """
    root = out_dir or job_dir(spark, "anomaly_feed")
    events_path = write_parquet(spark, A.anomaly_feed(saved(_readings(spark, data_dir))), "anomaly_feed",
                                f"{root}/events")
    events = spark.read.parquet(events_path)
    write_parquet(spark, A.severity_counts(events), "anomaly_feed", f"{root}/severity_counts")
    return events


def anomaly_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.severity_counts(A.anomaly_feed(saved(_readings(spark, data_dir))))


# ---- reference SQL (DuckDB) for the query checks ------------------------------------------

SOH_DROP_EVENTS_SQL = _R + """
, c AS (SELECT *, soh - lag(soh) OVER (PARTITION BY vehicle_id ORDER BY "timestamp", reading_id) AS chg
        FROM readings)
SELECT 'Sudden SoH Drop' AS type, reading_id, "timestamp", vehicle_id, chg AS value,
  CASE WHEN chg < -10 THEN 'High' ELSE 'Medium' END AS severity
FROM c WHERE chg < -5
"""

TEMPERATURE_EXTREMES_SQL = _R + """
SELECT 'Temperature Extreme' AS type, reading_id, "timestamp", vehicle_id, temperature AS value,
  CASE WHEN abs(temperature) > 50 THEN 'High' ELSE 'Medium' END AS severity
FROM readings WHERE temperature < -20 OR temperature > 60
"""

VOLTAGE_ANOMALIES_SQL = _R + """
, s AS (SELECT vehicle_id, avg(voltage) AS mu, stddev_samp(voltage) AS sd, count(voltage) AS n
        FROM readings GROUP BY vehicle_id)
SELECT 'Voltage Anomaly' AS type, reading_id, "timestamp", r.vehicle_id, voltage AS value, 'Medium' AS severity
FROM readings r JOIN s USING (vehicle_id)
WHERE s.n >= 2 AND s.sd > 0 AND abs(voltage - s.mu) > 3 * s.sd
"""

POWER_INCONSISTENCIES_SQL = _R + """
SELECT 'Power Inconsistency' AS type, reading_id, "timestamp", vehicle_id,
  abs(power - voltage * "current" / 1000) AS value, 'Low' AS severity
FROM readings WHERE abs(power - voltage * "current" / 1000) > 10
"""

ANOMALY_SEVERITY_COUNTS_SQL = _R + """
, c AS (SELECT *, soh - lag(soh) OVER (PARTITION BY vehicle_id ORDER BY "timestamp", reading_id) AS chg FROM readings),
 s AS (SELECT vehicle_id, avg(voltage) AS mu, stddev_samp(voltage) AS sd, count(voltage) AS n FROM readings GROUP BY 1),
 e AS (
  SELECT CASE WHEN chg < -10 THEN 'High' ELSE 'Medium' END AS severity FROM c WHERE chg < -5
  UNION ALL SELECT CASE WHEN abs(temperature) > 50 THEN 'High' ELSE 'Medium' END FROM readings
            WHERE temperature < -20 OR temperature > 60
  UNION ALL SELECT 'Medium' FROM readings r JOIN s USING (vehicle_id) WHERE s.n >= 2 AND s.sd > 0
            AND abs(voltage - s.mu) > 3 * s.sd
  UNION ALL SELECT 'Low' FROM readings WHERE abs(power - voltage * "current" / 1000) > 10)
SELECT CAST(count(*) FILTER (WHERE severity = 'High') AS BIGINT) AS high,
  CAST(count(*) FILTER (WHERE severity = 'Medium') AS BIGINT) AS medium,
  CAST(count(*) FILTER (WHERE severity = 'Low') AS BIGINT) AS low, count(*) AS total
FROM e
"""
