"""Descriptive, distribution and per-reading feature jobs over telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwatch.operators import features as X
from cellwatch.operators import profile as P
from cellwatch.sources.tables import load_readings, load_telemetry, read_table
from cellwatch.sources.tables import NORM_TYPE_SQL as _T, READINGS_CTE_SQL as _R


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.dataset_summary(load_readings(spark, data_dir, ["vehicle_id", "soh", "age_days", "timestamp"]))


def readings_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.per_type_counts(load_readings(spark, data_dir, ["vehicle_id", "vehicle_type"]))


def mean_soh_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.mean_soh_by_type(load_readings(spark, data_dir, ["vehicle_type", "soh"]))


def daily_health_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.daily_health_by_type(load_readings(spark, data_dir, ["timestamp", "vehicle_type", "soh"]))


def last_hour_means(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    cols = ["timestamp", "vehicle_id", "soh", "temperature", "power"]
    return P.recent_means(load_readings(spark, data_dir, cols), as_of)


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_active_vehicles(read_table(spark, data_dir, "telemetry"))


def approx_quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_quantiles(load_readings(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe(load_readings(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.correlation(load_readings(spark, data_dir, P.CORRELATED))


def trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.trend_lines(load_readings(spark, data_dir, ["vehicle_type", "soh", *P.TREND_X]))


def histogram_bins(spark: SparkSession, data_dir: str, nbins: int = 30) -> DataFrame:
    return P.histogram(load_readings(spark, data_dir, ["temperature"]), "temperature", nbins)


def grouped_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.grouped_distribution(load_readings(spark, data_dir, ["vehicle_type", *P.DISTRIBUTED]))


def equal_width_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.equal_width_soh_bands(load_readings(spark, data_dir, ["soh"]))


def health_status_bands(spark: SparkSession, data_dir: str, warning: float = 85.0,
                        critical: float = 80.0) -> DataFrame:
    return P.health_bands(load_readings(spark, data_dir, ["soh"]), warning, critical)


def sensor_long_format(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.sensor_long(load_readings(spark, data_dir, ["vehicle_id", "timestamp", *P.SENSORS]))


def vehicle_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.vehicle_list(load_readings(spark, data_dir, ["vehicle_id", "vehicle_type", "timestamp"]),
                          read_table(spark, data_dir, "vehicle_profiles"))


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.time_features(load_readings(spark, data_dir, ["timestamp"]))


def stress_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.stress_flags(load_readings(spark, data_dir, ["power", "energy_consumed", "temperature",
                                                         "depth_of_discharge"]))


def capacity_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.capacity_ratios(load_readings(spark, data_dir, ["power", "energy_consumed", "battery_capacity"]))


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["temperature", "power", "age_days", "cycle_count", "depth_of_discharge", "internal_resistance",
            "voltage", "current"]
    return X.interaction_features(load_readings(spark, data_dir, cols))


def type_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.type_encoding(load_readings(spark, data_dir, ["vehicle_type"]))


def percentile_rank_in_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.percentile_rank_in_type(load_readings(spark, data_dir, ["vehicle_type", *X.PER_TYPE]))


def zscore_in_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.zscore_in_type(load_readings(spark, data_dir, ["vehicle_type", *X.PER_TYPE]))


__all__ = [n for n in dir() if not n.startswith("_")]


# ---- reference SQL (DuckDB) for the query checks ------------------------------------------

DATASET_SUMMARY_SQL = _R + """
SELECT count(*) AS readings, count(DISTINCT vehicle_id) AS vehicles, avg(soh) AS avg_soh, min(soh) AS min_soh,
  max(soh) AS max_soh, min(age_days) AS min_age_days, max(age_days) AS max_age_days,
  min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
  CAST(floor((epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 86400e6) AS BIGINT) AS span_days
FROM readings
"""

READINGS_PER_TYPE_SQL = _R + f"""
SELECT {_T} AS vehicle_type, count(*) AS readings, count(DISTINCT vehicle_id) AS vehicles FROM readings GROUP BY 1
"""

MEAN_SOH_BY_TYPE_SQL = _R + f"""
SELECT {_T} AS vehicle_type, avg(soh) AS avg_soh, count(*) AS readings FROM readings GROUP BY 1
"""

DAILY_HEALTH_BY_TYPE_SQL = _R + f"""
SELECT CAST("timestamp" AS DATE) AS date, {_T} AS vehicle_type, avg(soh) AS avg_soh, count(*) AS readings
FROM readings GROUP BY 1, 2
"""

HISTOGRAM_BINS_SQL = _R + """
, v AS (SELECT temperature AS x FROM readings WHERE temperature IS NOT NULL),
 b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 30 AS w FROM v),
 c AS (SELECT CASE WHEN b.hi = b.lo THEN 1 ELSE least(CAST(floor((x - b.lo) / b.w) AS BIGINT) + 1, 30) END AS bin,
         count(*) AS n FROM v, b GROUP BY 1)
SELECT CAST(s.bin AS INTEGER) AS bin, b.lo + (s.bin - 1) * b.w AS lower, b.lo + s.bin * b.w AS upper,
  CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM range(1, 31) s(bin) CROSS JOIN b LEFT JOIN c ON c.bin = s.bin
"""

TIME_FEATURES_SQL = _R + """
SELECT reading_id, CAST(hour("timestamp") AS INTEGER) AS hour, CAST(isodow("timestamp") - 1 AS INTEGER) AS day_of_week,
  CAST(month("timestamp") AS INTEGER) AS month, CAST(floor((month("timestamp") % 12) / 3) AS INTEGER) AS season,
  sin(2 * pi() * hour("timestamp") / 24) AS hour_sin, cos(2 * pi() * hour("timestamp") / 24) AS hour_cos,
  sin(2 * pi() * (isodow("timestamp") - 1) / 7) AS day_sin, cos(2 * pi() * (isodow("timestamp") - 1) / 7) AS day_cos
FROM readings
"""

STRESS_FLAGS_SQL = _R + """
SELECT reading_id,
  CASE WHEN energy_consumed > 0 THEN power / energy_consumed ELSE 0.0 END AS energy_efficiency,
  CASE WHEN temperature < 0 OR temperature > 40 THEN 1 ELSE 0 END AS temp_stress,
  CASE WHEN depth_of_discharge > 0.8 THEN 1 ELSE 0 END AS cycle_stress
FROM readings
"""

INTERACTION_FEATURES_SQL = _R + """
SELECT reading_id, temperature * power AS temp_power_interaction,
  CAST(age_days AS DOUBLE) * cycle_count AS age_cycle_interaction,
  depth_of_discharge * temperature AS dod_temp_interaction,
  CASE WHEN voltage > 0 THEN internal_resistance / voltage ELSE 0.0 END AS resistance_voltage_ratio,
  CASE WHEN voltage > 0 AND "current" IS NULL THEN NULL
       WHEN voltage > 0 AND "current" <> 0 THEN power / (voltage * abs("current")) ELSE 0.0 END AS power_efficiency
FROM readings
"""

ZSCORE_IN_TYPE_SQL = _R + f"""
, t AS (SELECT *, {_T} AS ty FROM readings),
 s AS (SELECT ty, avg(battery_capacity) AS mb, stddev_samp(battery_capacity) AS sb, avg(cycle_count) AS mc,
         stddev_samp(cycle_count) AS sc, avg(age_days) AS ma, stddev_samp(age_days) AS sa FROM t GROUP BY ty)
SELECT reading_id,
  CASE WHEN battery_capacity IS NULL THEN NULL WHEN sb IS NULL OR sb = 0 THEN 0.0 ELSE (battery_capacity - mb) / sb END
    AS battery_capacity_zscore,
  CASE WHEN cycle_count IS NULL THEN NULL WHEN sc IS NULL OR sc = 0 THEN 0.0 ELSE (cycle_count - mc) / sc END
    AS cycle_count_zscore,
  CASE WHEN age_days IS NULL THEN NULL WHEN sa IS NULL OR sa = 0 THEN 0.0 ELSE (age_days - ma) / sa END
    AS age_days_zscore
FROM t JOIN s ON t.ty IS NOT DISTINCT FROM s.ty
"""

_NUMERIC = ["soh", "voltage", '"current"', "power", "temperature", "humidity", "internal_resistance", "cycle_count",
            "depth_of_discharge", "energy_consumed", "battery_capacity", "age_days"]

DESCRIBE_COLUMNS_SQL = _R + "\nUNION ALL ".join(
    f"""SELECT '{c.strip(chr(34))}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
  CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50,
  quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM readings""" for c in _NUMERIC)

EQUAL_WIDTH_BANDS_SQL = _R + """
, b AS (SELECT min(soh) AS lo, max(soh) AS hi FROM readings),
 x AS (SELECT reading_id, soh, CASE WHEN soh IS NULL THEN NULL WHEN lo = hi THEN 3
         WHEN soh <= lo + (hi - lo) / 5 * 1 THEN 1 WHEN soh <= lo + (hi - lo) / 5 * 2 THEN 2
         WHEN soh <= lo + (hi - lo) / 5 * 3 THEN 3 WHEN soh <= lo + (hi - lo) / 5 * 4 THEN 4 ELSE 5 END AS band
       FROM readings, b)
SELECT reading_id, soh, CAST(band AS INTEGER) AS band,
  CASE band WHEN 1 THEN 'Very Low' WHEN 2 THEN 'Low' WHEN 3 THEN 'Medium' WHEN 4 THEN 'High' WHEN 5 THEN 'Very High' END
    AS label
FROM x
"""

HEALTH_STATUS_BANDS_SQL = _R + """
SELECT reading_id, soh,
  CASE WHEN soh IS NULL THEN NULL WHEN soh >= 95 THEN 'Excellent' WHEN soh >= 90 THEN 'Good' WHEN soh >= 85 THEN 'Fair'
       WHEN soh >= 80 THEN 'Poor' ELSE 'Critical' END AS health_status,
  CASE WHEN soh IS NULL THEN NULL WHEN soh > 85 THEN 'Healthy' WHEN soh > 80 THEN 'Warning' ELSE 'Critical' END
    AS fleet_band,
  CASE WHEN soh IS NULL THEN NULL WHEN soh < 80 THEN 'Critical' WHEN soh < 85 THEN 'Warning' ELSE 'Healthy' END
    AS alert_band
FROM readings
"""

TYPE_ENCODING_SQL = _R + f"""
, t AS (SELECT reading_id, {_T} AS vehicle_type FROM readings),
 k AS (SELECT vehicle_type, CAST(row_number() OVER (ORDER BY vehicle_type) - 1 AS INTEGER) AS code
       FROM (SELECT DISTINCT vehicle_type FROM t WHERE vehicle_type IS NOT NULL))
SELECT reading_id, t.vehicle_type, k.code AS vehicle_type_encoded FROM t LEFT JOIN k USING (vehicle_type)
"""

CAPACITY_RATIOS_SQL = _R + """
SELECT reading_id, CASE WHEN battery_capacity <> 0 THEN power / battery_capacity END AS power_density,
  CASE WHEN battery_capacity <> 0 THEN energy_consumed / battery_capacity END AS capacity_utilization
FROM readings
"""

PERCENTILE_RANK_IN_TYPE_SQL = _R + f"""
, t AS (SELECT *, {_T} AS ty FROM readings)
SELECT reading_id,
  CASE WHEN battery_capacity IS NULL THEN NULL ELSE
    ((SELECT count(*) FROM t u WHERE u.ty IS NOT DISTINCT FROM t.ty AND u.battery_capacity < t.battery_capacity)
     + ((SELECT count(*) FROM t u WHERE u.ty IS NOT DISTINCT FROM t.ty AND u.battery_capacity = t.battery_capacity) + 1) / 2.0)
    / (SELECT count(battery_capacity) FROM t u WHERE u.ty IS NOT DISTINCT FROM t.ty) END AS battery_capacity_normalized,
  CASE WHEN cycle_count IS NULL THEN NULL ELSE
    ((SELECT count(*) FROM t u WHERE u.ty IS NOT DISTINCT FROM t.ty AND u.cycle_count < t.cycle_count)
     + ((SELECT count(*) FROM t u WHERE u.ty IS NOT DISTINCT FROM t.ty AND u.cycle_count = t.cycle_count) + 1) / 2.0)
    / (SELECT count(cycle_count) FROM t u WHERE u.ty IS NOT DISTINCT FROM t.ty) END AS cycle_count_normalized,
  CASE WHEN age_days IS NULL THEN NULL ELSE
    ((SELECT count(*) FROM t u WHERE u.ty IS NOT DISTINCT FROM t.ty AND u.age_days < t.age_days)
     + ((SELECT count(*) FROM t u WHERE u.ty IS NOT DISTINCT FROM t.ty AND u.age_days = t.age_days) + 1) / 2.0)
    / (SELECT count(age_days) FROM t u WHERE u.ty IS NOT DISTINCT FROM t.ty) END AS age_days_normalized
FROM t
"""

VEHICLE_LIST_SQL = _R + f"""
SELECT vehicle_id,
  lower(trim(arg_max(vehicle_type, struct_pack(t := "timestamp", r := reading_id)) FILTER (WHERE vehicle_type IS NOT NULL),
             chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS vehicle_type,
  min("timestamp") AS first_seen, max("timestamp") AS last_seen, count(*) AS readings,
  vehicle_id IN (SELECT vehicle_id FROM vehicle_profiles) AS has_profile
FROM readings GROUP BY vehicle_id
"""

SENSOR_LONG_FORMAT_SQL = _R + """
SELECT reading_id, vehicle_id, "timestamp", u.variable, u.value
FROM readings UNPIVOT INCLUDE NULLS (value FOR variable IN (soh, voltage, "current", power, temperature, humidity,
                                                         internal_resistance, depth_of_discharge, energy_consumed)) u
"""

LAST_HOUR_MEANS_SQL = _R + """
SELECT count(*) AS readings, count(DISTINCT vehicle_id) AS vehicles, avg(soh) AS avg_soh,
  avg(temperature) AS avg_temperature, avg(power) AS avg_power
FROM readings WHERE "timestamp" >= (SELECT max("timestamp") FROM readings) - INTERVAL 1 HOUR
"""

_CORR = ["soh", "voltage", '"current"', "power", "temperature", "internal_resistance", "cycle_count", "age_days"]

CORRELATION_MATRIX_SQL = _R + "\nUNION ALL\n".join(
    f"""SELECT '{a.strip(chr(34))}' AS x, '{b.strip(chr(34))}' AS y, CAST(regr_count({a}, {b}) AS BIGINT) AS n,
  CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0
       THEN {'1.0' if a == b else f'greatest(-1.0, least(1.0, regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b}))))'}
  END AS r FROM readings""" for a in _CORR for b in _CORR)

TREND_LINES_SQL = _R + f"""
, t AS (SELECT *, {_T} AS ty FROM readings),
 g AS (SELECT CASE WHEN grouping(ty) = 1 THEN 'all' ELSE ty END AS vehicle_type,
""" + ",\n".join(
    f"""    regr_count(soh, {x}) AS n_{x}, regr_slope(soh, {x}) AS s_{x}, regr_intercept(soh, {x}) AS i_{x},
    regr_r2(soh, {x}) AS r_{x}, regr_sxx(soh, {x}) AS v_{x}""" for x in ["temperature", "cycle_count", "age_days"]) + """
  FROM t GROUP BY GROUPING SETS ((ty), ()))
""" + "\nUNION ALL\n".join(
    f"""SELECT vehicle_type, '{x}' AS x_column, CAST(n_{x} AS BIGINT) AS n,
  CASE WHEN n_{x} >= 2 AND v_{x} > 0 THEN s_{x} END AS slope,
  CASE WHEN n_{x} >= 2 AND v_{x} > 0 THEN i_{x} END AS intercept,
  CASE WHEN n_{x} >= 2 AND v_{x} > 0 THEN r_{x} END AS r2 FROM g""" for x in ["temperature", "cycle_count", "age_days"])

GROUPED_DISTRIBUTION_SQL = _R + f"""
, l AS (SELECT {_T} AS vehicle_type, u.variable, u.value
        FROM readings UNPIVOT (value FOR variable IN (soh, voltage, "current", power, temperature,
                                                      internal_resistance)) u),
 s AS (SELECT vehicle_type, variable, count(*) AS n, min(value) AS min, quantile_cont(value, 0.25) AS q1,
         quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max
       FROM l GROUP BY ALL)
SELECT s.vehicle_type, s.variable, s.n, s.min, s.q1, s.median, s.q3, s.max,
  min(l.value) FILTER (WHERE l.value >= s.q1 - 1.5 * (s.q3 - s.q1)) AS lower_whisker,
  max(l.value) FILTER (WHERE l.value <= s.q3 + 1.5 * (s.q3 - s.q1)) AS upper_whisker,
  CAST(count(*) FILTER (WHERE l.value < s.q1 - 1.5 * (s.q3 - s.q1) OR l.value > s.q3 + 1.5 * (s.q3 - s.q1)) AS BIGINT)
    AS outliers
FROM s JOIN l ON l.vehicle_type IS NOT DISTINCT FROM s.vehicle_type AND l.variable = s.variable
GROUP BY ALL
"""
