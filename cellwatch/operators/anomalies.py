"""Anomaly rules over readings and their union into one event feed.

Each rule emits ``(type, reading_id, timestamp, vehicle_id, value, severity)``.
A rule whose input columns are missing from the frame is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.operators.sequence import with_previous

EVENT_COLUMNS = ["type", "reading_id", "timestamp", "vehicle_id", "value", "severity"]
SOH_DROP = "Sudden SoH Drop"
TEMPERATURE_EXTREME = "Temperature Extreme"
VOLTAGE_ANOMALY = "Voltage Anomaly"
POWER_INCONSISTENCY = "Power Inconsistency"
SEVERITIES = ["High", "Medium", "Low"]


def _event(df: DataFrame, kind: str, value, severity) -> DataFrame:
    return df.select(F.lit(kind).alias("type"), "reading_id", "timestamp", "vehicle_id",
                     value.cast("double").alias("value"), severity.alias("severity"))


def soh_drops(readings: DataFrame, threshold: float = -5.0, high: float = -10.0) -> DataFrame:
    """Change from the vehicle's previous reading below ``threshold``."""
    paired = with_previous(readings.select("reading_id", "timestamp", "vehicle_id", "soh"), ["soh"])
    change = F.col("soh") - F.col("prev_soh")
    fired = paired.withColumn("_chg", change).filter(F.col("_chg") < threshold)
    return _event(fired, SOH_DROP, F.col("_chg"), F.when(F.col("_chg") < high, "High").otherwise("Medium"))


def temperature_extremes(readings: DataFrame, low: float = -20.0, high: float = 60.0) -> DataFrame:
    t = F.col("temperature")
    fired = readings.filter((t < low) | (t > high))
    return _event(fired, TEMPERATURE_EXTREME, t, F.when(F.abs(t) > 50, "High").otherwise("Medium"))


def voltage_anomalies(readings: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Voltage more than ``sigmas`` sample deviations from the vehicle's mean.

    The per-vehicle statistics are a grouped aggregate (combined map-side) that
    is joined back; adaptive execution splits the join for a very busy vehicle.
    """
    stats = (readings.groupBy("vehicle_id")
             .agg(F.avg("voltage").alias("_mu"), F.stddev_samp("voltage").alias("_sd"),
                  F.count("voltage").alias("_nv"))
             .filter((F.col("_nv") >= 2) & (F.col("_sd") > 0)))
    joined = readings.join(stats, "vehicle_id", "inner")
    fired = joined.filter(F.abs(F.col("voltage") - F.col("_mu")) > sigmas * F.col("_sd"))
    return _event(fired, VOLTAGE_ANOMALY, F.col("voltage"), F.lit("Medium"))


def power_inconsistencies(readings: DataFrame, tolerance_kw: float = 10.0) -> DataFrame:
    d = F.abs(F.col("power") - F.col("voltage") * F.col("current") / 1000)
    fired = readings.withColumn("_d", d).filter(F.col("_d") > tolerance_kw)
    return _event(fired, POWER_INCONSISTENCY, F.col("_d"), F.lit("Low"))


def anomaly_feed(readings: DataFrame) -> DataFrame:
    """Union of every rule whose columns are present; one event per (rule, reading)."""
    cols = set(readings.columns)
    parts = []
    if "soh" in cols:
        parts.append(soh_drops(readings))
    if "temperature" in cols:
        parts.append(temperature_extremes(readings))
    if "voltage" in cols:
        parts.append(voltage_anomalies(readings))
    if {"power", "voltage", "current"} <= cols:
        parts.append(power_inconsistencies(readings))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def severity_counts(events: DataFrame) -> DataFrame:
    """One row: events per severity (0 when absent) and the total."""
    return events.agg(*[F.count_if(F.col("severity") == s).alias(s.lower()) for s in SEVERITIES],
                      F.count("*").alias("total"))
