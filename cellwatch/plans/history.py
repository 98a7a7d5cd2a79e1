"""Per-vehicle history jobs: changes, lags, rolling windows, sequences, splits, degradation, resampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwatch.operators import history as H
from cellwatch.operators import history_blocks
from cellwatch.operators.ingest import clean_rows
from cellwatch.sources.schemas import NUMERIC_COLUMNS
from cellwatch.sources.tables import load_readings, read_table
from cellwatch.sources.tables import READINGS_CTE_SQL as _R
from cellwatch.sources.tables import CLEAN_CTE_SQL as _C


def ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that pass ingest validation (reset clocks and bad ids removed)."""
    return clean_rows(read_table(spark, data_dir, "telemetry"))


def cumulative_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.cumulative_change(load_readings(spark, data_dir, ["vehicle_id", "timestamp", *H.CHANGE_COLUMNS]))


def rate_of_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.rate_of_change(load_readings(spark, data_dir, ["vehicle_id", "timestamp", *H.CHANGE_COLUMNS]))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.lag_features(load_readings(spark, data_dir, ["vehicle_id", "timestamp", *H.LAG_COLUMNS]))


def rolling_statistics(spark: SparkSession, data_dir: str, window_days=(7, 30), rows_per_day: int = 24) -> DataFrame:
    cols = ["vehicle_id", "timestamp", *H.ROLLING_COLUMNS]
    return history_blocks.rolling_statistics(load_readings(spark, data_dir, cols), list(window_days), rows_per_day)


def training_sequences(spark: SparkSession, data_dir: str, length: int = 24) -> DataFrame:
    cols = ["vehicle_id", "timestamp", *H.SEQUENCE_FEATURES]
    return H.training_sequences(load_readings(spark, data_dir, cols), H.SEQUENCE_FEATURES, length)


def holdout_split(spark: SparkSession, data_dir: str, test_size: float = 0.2) -> DataFrame:
    base = ingested(spark, data_dir).filter("soh IS NOT NULL")
    return H.holdout_split(base, test_size)


def degradation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.degradation(ingested(spark, data_dir))


def annual_degradation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.annual_rate(ingested(spark, data_dir))


def history_head_tail(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return H.head_tail(load_readings(spark, data_dir, ["vehicle_id", "timestamp", "soh"]), n)


def hourly_resample(spark: SparkSession, data_dir: str, unit: str = "hour") -> DataFrame:
    return H.hourly_resample(ingested(spark, data_dir), unit)


def fleet_mean_resample(spark: SparkSession, data_dir: str, unit: str = "hour") -> DataFrame:
    return H.fleet_mean_resample(ingested(spark, data_dir), NUMERIC_COLUMNS, unit)


__all__ = [n for n in dir() if not n.startswith("_")]


# ---- reference SQL (DuckDB) for the query checks ------------------------------------------

CUMULATIVE_CHANGE_SQL = _R + """
, f AS (SELECT *, first_value(soh) OVER w AS fs, first_value(internal_resistance) OVER w AS fi,
               first_value(voltage) OVER w AS fv
        FROM readings WINDOW w AS (PARTITION BY vehicle_id ORDER BY "timestamp", reading_id))
SELECT reading_id,
  CASE WHEN soh IS NULL OR fs IS NULL THEN NULL WHEN fs = 0 THEN 0 ELSE (soh - fs) / fs END AS soh_cumulative_change,
  CASE WHEN internal_resistance IS NULL OR fi IS NULL THEN NULL WHEN fi = 0 THEN 0
       ELSE (internal_resistance - fi) / fi END AS internal_resistance_cumulative_change,
  CASE WHEN voltage IS NULL OR fv IS NULL THEN NULL WHEN fv = 0 THEN 0 ELSE (voltage - fv) / fv END
       AS voltage_cumulative_change
FROM f
"""

RATE_OF_CHANGE_SQL = _R + """
, f AS (SELECT reading_id, vehicle_id, "timestamp",
          last_value(soh IGNORE NULLS) OVER w AS s, last_value(internal_resistance IGNORE NULLS) OVER w AS i,
          last_value(voltage IGNORE NULLS) OVER w AS v,
          row_number() OVER (PARTITION BY vehicle_id ORDER BY "timestamp", reading_id) AS pos
        FROM readings
        WINDOW w AS (PARTITION BY vehicle_id ORDER BY "timestamp", reading_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
 l AS (SELECT *, lag(s, 24) OVER o AS s0, lag(i, 24) OVER o AS i0, lag(v, 24) OVER o AS v0
       FROM f WINDOW o AS (PARTITION BY vehicle_id ORDER BY "timestamp", reading_id))
SELECT reading_id,
  CASE WHEN pos <= 24 OR s IS NULL OR s0 IS NULL OR (s = 0 AND s0 = 0) THEN 0.0 WHEN s0 = 0 THEN NULL
       ELSE s / s0 - 1 END AS soh_rate_of_change,
  CASE WHEN pos <= 24 OR i IS NULL OR i0 IS NULL OR (i = 0 AND i0 = 0) THEN 0.0 WHEN i0 = 0 THEN NULL
       ELSE i / i0 - 1 END AS internal_resistance_rate_of_change,
  CASE WHEN pos <= 24 OR v IS NULL OR v0 IS NULL OR (v = 0 AND v0 = 0) THEN 0.0 WHEN v0 = 0 THEN NULL
       ELSE v / v0 - 1 END AS voltage_rate_of_change
FROM l
"""

LAG_FEATURES_SQL = _R + """
, long AS (
  SELECT reading_id, vehicle_id, "timestamp", u.variable, u.value
  FROM readings UNPIVOT INCLUDE NULLS (value FOR variable IN (soh, voltage, "current", temperature,
                                                             internal_resistance)) u),
 lags AS (SELECT * FROM long, (VALUES (1), (6), (24)) t(lag)),
 raw AS (SELECT reading_id, vehicle_id, variable, lag, "timestamp",
           lag(value, lag) OVER (PARTITION BY vehicle_id, variable, lag ORDER BY "timestamp", reading_id) AS raw
         FROM lags)
SELECT reading_id, vehicle_id, variable, CAST(lag AS INTEGER) AS lag,
  first_value(raw IGNORE NULLS) OVER (PARTITION BY vehicle_id, variable, lag ORDER BY "timestamp", reading_id
                                      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS value
FROM raw
"""

ROLLING_STATISTICS_SQL = _R + """
, long AS (
  SELECT reading_id, vehicle_id, "timestamp", u.variable, u.value
  FROM readings UNPIVOT INCLUDE NULLS (value FOR variable IN (voltage, "current", power, temperature,
                                                             internal_resistance, soh)) u)
SELECT reading_id, vehicle_id, variable, 7 AS window_days,
  avg(value) OVER w7 AS mean, stddev_samp(value) OVER w7 AS std, min(value) OVER w7 AS min, max(value) OVER w7 AS max
FROM long WINDOW w7 AS (PARTITION BY vehicle_id, variable ORDER BY "timestamp", reading_id
                        ROWS BETWEEN 167 PRECEDING AND CURRENT ROW)
UNION ALL
SELECT reading_id, vehicle_id, variable, 30 AS window_days,
  avg(value) OVER w30, stddev_samp(value) OVER w30, min(value) OVER w30, max(value) OVER w30
FROM long WINDOW w30 AS (PARTITION BY vehicle_id, variable ORDER BY "timestamp", reading_id
                         ROWS BETWEEN 719 PRECEDING AND CURRENT ROW)
"""

HISTORY_HEAD_TAIL_SQL = _R + """
, p AS (SELECT vehicle_id, reading_id, "timestamp", soh,
          row_number() OVER (PARTITION BY vehicle_id ORDER BY "timestamp", reading_id) AS h,
          row_number() OVER (PARTITION BY vehicle_id ORDER BY "timestamp" DESC, reading_id DESC) AS t
        FROM readings)
SELECT vehicle_id, 'head' AS "end", CAST(h AS INTEGER) AS position, reading_id, "timestamp", soh FROM p WHERE h <= 10
UNION ALL
SELECT vehicle_id, 'tail', CAST(t AS INTEGER), reading_id, "timestamp", soh FROM p WHERE t <= 10
"""

TRAINING_SEQUENCES_COUNT_SQL = _R + """
SELECT vehicle_id, count(*) - 24 AS sequences FROM readings GROUP BY vehicle_id HAVING count(*) > 24
"""


HOLDOUT_SPLIT_SQL = _C + """
, p AS (SELECT reading_id, vehicle_id,
          row_number() OVER (PARTITION BY vehicle_id ORDER BY "timestamp", reading_id) AS position,
          count(*) OVER (PARTITION BY vehicle_id) AS n
        FROM clean WHERE soh IS NOT NULL)
SELECT reading_id, vehicle_id, position, CASE WHEN position > n - ceil(n * 0.2) THEN 'test' ELSE 'train' END AS split
FROM p
"""

DEGRADATION_METRICS_SQL = _C + """
, p AS (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY "timestamp", reading_id) AS pos
        FROM clean WHERE soh IS NOT NULL),
 g AS (SELECT vehicle_id,
         arg_max(vehicle_type, struct_pack(t := "timestamp", r := reading_id)) FILTER (WHERE vehicle_type IS NOT NULL)
           AS vehicle_type,
         arg_min(soh, struct_pack(t := "timestamp", r := reading_id)) AS first_soh,
         arg_max(soh, struct_pack(t := "timestamp", r := reading_id)) AS last_soh,
         CAST(floor((epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 86400e6) AS BIGINT) AS span_days,
         regr_slope(soh, pos) AS slope, count(*) AS n
       FROM p GROUP BY vehicle_id HAVING count(*) >= 2),
 r AS (SELECT *, first_soh - last_soh AS soh_loss,
         CASE WHEN span_days = 0 THEN 0.0 ELSE (first_soh - last_soh) / span_days * 365 END AS annual_rate FROM g)
SELECT vehicle_id, vehicle_type, CAST(round(CAST(first_soh AS DECIMAL(38, 9)), 2) AS DOUBLE) AS first_soh,
  CAST(round(CAST(last_soh AS DECIMAL(38, 9)), 2) AS DOUBLE) AS last_soh,
  CAST(round(CAST(soh_loss AS DECIMAL(38, 9)), 2) AS DOUBLE) AS soh_loss, span_days,
  CAST(round(CAST(annual_rate AS DECIMAL(38, 9)), 2) AS DOUBLE) AS annual_rate,
  CAST(round(CAST(slope AS DECIMAL(38, 9)), 4) AS DOUBLE) AS slope,
  CASE WHEN annual_rate > 0 THEN CAST(round(CAST((last_soh - 80) / annual_rate AS DECIMAL(38, 9)), 1) AS DOUBLE) END
    AS remaining_years,
  NOT (annual_rate > 0) AS unbounded,
  CASE WHEN last_soh >= 95 THEN 'Excellent' WHEN last_soh >= 90 THEN 'Good' WHEN last_soh >= 85 THEN 'Fair'
       WHEN last_soh >= 80 THEN 'Poor' ELSE 'Critical' END AS health_status
FROM r
"""

ANNUAL_DEGRADATION_RATE_SQL = _C + """
, g AS (SELECT vehicle_id,
          arg_min(vehicle_type, struct_pack(t := "timestamp", r := reading_id)) FILTER (WHERE vehicle_type IS NOT NULL)
            AS vehicle_type,
          arg_min(soh, struct_pack(t := "timestamp", r := reading_id)) AS f,
          arg_max(soh, struct_pack(t := "timestamp", r := reading_id)) AS l,
          floor((epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 86400e6) AS span, count(*) AS n
        FROM clean WHERE soh IS NOT NULL GROUP BY vehicle_id)
SELECT vehicle_id, vehicle_type, (f - l) / span * 365 AS annual_rate FROM g WHERE n >= 2 AND span >= 1
"""

HOURLY_RESAMPLE_SQL = _C + """
, h AS (SELECT *, date_trunc('hour', "timestamp") AS bucket_start FROM clean),
 a AS (SELECT vehicle_id, bucket_start, count(*) AS readings, avg(soh) AS soh, avg(voltage) AS voltage,
         avg("current") AS "current", avg(power) AS power, avg(temperature) AS temperature, avg(humidity) AS humidity,
         avg(internal_resistance) AS internal_resistance, avg(depth_of_discharge) AS depth_of_discharge,
         coalesce(sum(energy_consumed), 0.0) AS energy_consumed,
         arg_max(cycle_count, struct_pack(t := "timestamp", r := reading_id)) FILTER (WHERE cycle_count IS NOT NULL)
           AS cycle_count,
         arg_max(age_days, struct_pack(t := "timestamp", r := reading_id)) FILTER (WHERE age_days IS NOT NULL)
           AS age_days,
         arg_min(battery_capacity, struct_pack(t := "timestamp", r := reading_id))
           FILTER (WHERE battery_capacity IS NOT NULL) AS battery_capacity
       FROM h GROUP BY vehicle_id, bucket_start),
 s AS (SELECT vehicle_id, unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 1 HOUR)) AS bucket_start
       FROM a GROUP BY vehicle_id)
SELECT s.vehicle_id, s.bucket_start, CAST(coalesce(a.readings, 0) AS BIGINT) AS readings, a.soh, a.voltage, a."current",
  a.power, a.temperature, a.humidity, a.internal_resistance, a.depth_of_discharge,
  coalesce(a.energy_consumed, 0.0) AS energy_consumed, a.cycle_count, a.age_days, a.battery_capacity
FROM s LEFT JOIN a USING (vehicle_id, bucket_start)
"""

FLEET_MEAN_RESAMPLE_SQL = _C + """
, a AS (SELECT date_trunc('hour', "timestamp") AS bucket_start, count(*) AS readings, avg(soh) AS soh,
          avg(voltage) AS voltage, avg("current") AS "current", avg(power) AS power, avg(temperature) AS temperature,
          avg(humidity) AS humidity, avg(internal_resistance) AS internal_resistance, avg(cycle_count) AS cycle_count,
          avg(depth_of_discharge) AS depth_of_discharge, avg(energy_consumed) AS energy_consumed,
          avg(battery_capacity) AS battery_capacity, avg(age_days) AS age_days
        FROM clean GROUP BY 1),
 s AS (SELECT unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 1 HOUR)) AS bucket_start FROM a)
SELECT s.bucket_start, CAST(coalesce(a.readings, 0) AS BIGINT) AS readings, a.soh, a.voltage, a."current", a.power,
  a.temperature, a.humidity, a.internal_resistance, a.cycle_count, a.depth_of_discharge, a.energy_consumed,
  a.battery_capacity, a.age_days
FROM s LEFT JOIN a USING (bucket_start)
"""


def degradation_vs_expected(spark: SparkSession, data_dir: str, factor: float = 1.5) -> DataFrame:
    """Observed against expected yearly degradation per vehicle, flagging fast degraders."""
    return H.degradation_vs_expected(ingested(spark, data_dir), read_table(spark, data_dir, "vehicle_profiles"), factor)


DEGRADATION_VS_EXPECTED_SQL = ANNUAL_DEGRADATION_RATE_SQL.replace(
    "SELECT vehicle_id, vehicle_type, (f - l) / span * 365 AS annual_rate FROM g WHERE n >= 2 AND span >= 1",
    """, o AS (SELECT vehicle_id, vehicle_type, (f - l) / span * 365 AS annual_rate FROM g WHERE n >= 2 AND span >= 1),
 p AS (SELECT DISTINCT ON (vehicle_id) vehicle_id, degradation_rate, usage_pattern FROM vehicle_profiles
       ORDER BY vehicle_id, created_at DESC, profile_id DESC)
SELECT vehicle_id, vehicle_type, usage_pattern, annual_rate AS observed_rate, degradation_rate AS expected_rate,
  annual_rate - degradation_rate AS excess_rate,
  CASE WHEN degradation_rate <> 0 THEN annual_rate / degradation_rate END AS rate_ratio,
  coalesce(CASE WHEN degradation_rate <> 0 THEN annual_rate / degradation_rate END > 1.5, false) AS faster_than_expected
FROM o JOIN p USING (vehicle_id)""")
