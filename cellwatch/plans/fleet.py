"""Fleet reports built on the latest per-vehicle snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.functions.bands import CRITICAL, WARNING
from cellwatch.operators import fleet
from cellwatch.operators.snapshot import filter_readings, latest_reading, latest_snapshot
from cellwatch.sources.tables import load_readings, load_telemetry, read_table
from cellwatch.sources.tables import NORM_TYPE_SQL as _T, READINGS_CTE_SQL as _R, SNAPSHOT_CTE_SQL as _S


def _snapshot(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Snapshot of the readings passing the fleet filter.

    The filter runs on the stored values, before NaN becomes null, so its range
    tests reach the Parquet scan; a NaN fails a range test just as a null does.
    """
    from cellwatch.sources.tables import nulls_for_nan
    raw = read_table(spark, data_dir, "telemetry")
    return latest_snapshot(nulls_for_nan(filter_readings(raw, **filters)))


def latest_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle, the last known value of every reading column."""
    return _snapshot(spark, data_dir)


def latest_reading_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle, the complete newest reading, nulls included."""
    return latest_reading(load_telemetry(spark, data_dir))


def fleet_health_by_type(spark: SparkSession, data_dir: str, warning: float = WARNING,
                         critical: float = CRITICAL, types: list[str] | None = None,
                         soh_range: tuple[float, float] | None = None,
                         age_range: tuple[float, float] | None = None) -> DataFrame:
    """Per vehicle type: vehicles healthy, in warning or critical now, mean soh, capacity."""
    snap = _snapshot(spark, data_dir, types=types, soh_range=soh_range, age_range=age_range)
    return fleet.health_by_type(snap, warning, critical)


def fleet_kpis(spark: SparkSession, data_dir: str, warning: float = WARNING,
               critical: float = CRITICAL) -> DataFrame:
    """Fleet headline figures from the snapshot; mean temperature over all readings."""
    return fleet.kpis(_snapshot(spark, data_dir), load_readings(spark, data_dir, ["temperature"]),
                      warning, critical)


def fleet_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.statistics(_snapshot(spark, data_dir))


def capacity_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.capacity_by_type(_snapshot(spark, data_dir))


def performance_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.performance_by_type(_snapshot(spark, data_dir))


def type_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.type_scorecard(_snapshot(spark, data_dir))


def benchmark_gaps(spark: SparkSession, data_dir: str, warning: float = WARNING,
                   critical: float = CRITICAL) -> DataFrame:
    return fleet.benchmark_gaps(_snapshot(spark, data_dir), warning, critical)


def best_worst_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.best_worst(_snapshot(spark, data_dir))


def vehicle_summary_worst_first(spark: SparkSession, data_dir: str, warning: float = WARNING,
                                critical: float = CRITICAL) -> DataFrame:
    return fleet.vehicle_summary(_snapshot(spark, data_dir), warning, critical)


def maintenance_alerts(spark: SparkSession, data_dir: str, warning: float = WARNING,
                       critical: float = CRITICAL) -> DataFrame:
    return fleet.alerts(_snapshot(spark, data_dir), warning, critical)


def maintenance_report(spark: SparkSession, data_dir: str, warning: float = WARNING,
                       critical: float = CRITICAL, out_dir: str | None = None) -> DataFrame:
    """Maintenance recommendations per vehicle; also written as CSV, lowest soh first."""
    from cellwatch.sources.sinks import write_csv
    report = fleet.maintenance_recommendations(_snapshot(spark, data_dir), warning, critical)
    write_csv(spark, report.orderBy(F.col("soh").asc_nulls_last(), "vehicle_id"),
              "maintenance_report", out_dir)
    return report


def maintenance_workload(spark: SparkSession, data_dir: str, warning: float = WARNING,
                         critical: float = CRITICAL) -> DataFrame:
    report = fleet.maintenance_recommendations(_snapshot(spark, data_dir), warning, critical)
    return fleet.maintenance_workload(report)


def power_per_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.power_per_capacity(_snapshot(spark, data_dir))


def health_by_type_and_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.health_by_type_and_age(_snapshot(spark, data_dir))


def regional_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.regional_summary(_snapshot(spark, data_dir), read_table(spark, data_dir, "vehicle_regions"))


def composite_health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["vehicle_id", "timestamp", "soh", "temperature", "voltage", "depth_of_discharge"]
    return fleet.composite_health(load_readings(spark, data_dir, cols))


# ---- reference SQL (DuckDB) for the query checks ------------------------------------------

LATEST_SNAPSHOT_SQL = _S + "SELECT * FROM snapshot"

FLEET_HEALTH_BY_TYPE_SQL = _S + f"""
SELECT {_T} AS vehicle_type, count(*) AS vehicles, avg(soh) AS avg_soh,
  CAST(count(*) FILTER (WHERE soh > 85) AS BIGINT) AS healthy,
  CAST(count(*) FILTER (WHERE soh > 80 AND soh <= 85) AS BIGINT) AS warning,
  CAST(count(*) FILTER (WHERE soh <= 80) AS BIGINT) AS critical,
  sum(battery_capacity) AS total_capacity
FROM snapshot GROUP BY 1
"""

CAPACITY_BY_TYPE_SQL = _S + f"""
SELECT {_T} AS vehicle_type, avg(battery_capacity) AS avg_capacity, sum(battery_capacity) AS total_capacity,
  count(*) AS vehicles
FROM snapshot GROUP BY 1
"""

BEST_WORST_VEHICLE_SQL = _S + """
SELECT * FROM (SELECT 'best' AS which, vehicle_id, vehicle_type, soh FROM snapshot WHERE soh IS NOT NULL
               ORDER BY soh DESC, vehicle_id LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'worst', vehicle_id, vehicle_type, soh FROM snapshot WHERE soh IS NOT NULL
               ORDER BY soh ASC, vehicle_id LIMIT 1)
"""

MAINTENANCE_ALERTS_SQL = _S + """
SELECT vehicle_id, vehicle_type, soh,
  CASE WHEN soh > 80 THEN 'Warning' ELSE 'Critical' END AS status,
  CASE WHEN soh > 80 THEN 'SCHEDULE MAINTENANCE' ELSE 'IMMEDIATE MAINTENANCE' END AS action,
  CASE WHEN soh > 80 THEN 'MEDIUM' ELSE 'HIGH' END AS priority
FROM snapshot WHERE soh <= 85
"""

MAINTENANCE_REPORT_SQL = _S + """
, r AS (SELECT vehicle_id, vehicle_type, soh, concat_ws('; ',
    CASE WHEN soh <= 80 THEN 'Battery replacement required' WHEN soh <= 85 THEN 'Battery inspection recommended' END,
    CASE WHEN temperature > 40 THEN 'Cooling system check' WHEN temperature < 0 THEN 'Heating system check' END,
    CASE WHEN cycle_count > 5000 THEN 'High-cycle maintenance check' END,
    CASE WHEN age_days > 1000 THEN 'Comprehensive inspection due to age' END) AS recommendations,
  CASE WHEN soh <= 80 THEN 'High' WHEN soh <= 85 THEN 'Medium' ELSE 'Low' END AS urgency
  FROM snapshot)
SELECT * FROM r WHERE recommendations <> ''
"""

VEHICLE_SUMMARY_WORST_FIRST_SQL = _S + """
SELECT vehicle_id, vehicle_type, soh, age_days, battery_capacity, cycle_count, temperature,
  CASE WHEN soh IS NULL THEN NULL WHEN soh > 85 THEN 'Healthy' WHEN soh > 80 THEN 'Warning' ELSE 'Critical' END
    AS status,
  row_number() OVER (ORDER BY soh ASC NULLS LAST, vehicle_id) AS position
FROM snapshot
"""

POWER_PER_CAPACITY_SQL = _S + """
SELECT vehicle_id, vehicle_type,
  CASE WHEN battery_capacity > 0 THEN abs(power) / battery_capacity ELSE 0.0 END AS power_per_capacity
FROM snapshot
"""

_RND = "CAST(round(CAST({} AS DECIMAL(38, 9)), 2) AS DOUBLE)"

FLEET_KPIS_SQL = _S + """
, k AS (SELECT count(*) AS vehicles, avg(soh) AS avg_soh,
          CAST(count(*) FILTER (WHERE soh > 85) AS BIGINT) AS healthy,
          CAST(count(*) FILTER (WHERE soh > 80 AND soh <= 85) AS BIGINT) AS warning,
          CAST(count(*) FILTER (WHERE soh <= 80) AS BIGINT) AS critical,
          avg(age_days) AS avg_age_days, sum(battery_capacity) AS total_capacity FROM snapshot)
SELECT vehicles, avg_soh, healthy, warning, critical,
  CASE WHEN vehicles > 0 THEN 100.0 * healthy / vehicles ELSE 0.0 END AS healthy_share,
  warning + critical AS active_alerts, avg_age_days, total_capacity,
  (SELECT avg(temperature) FROM readings) AS avg_temperature
FROM k
"""

PERFORMANCE_BY_TYPE_SQL = _S + f"""
SELECT {_T} AS vehicle_type, {_RND.format('avg(soh)')} AS avg_soh, {_RND.format('min(soh)')} AS min_soh,
  {_RND.format('max(soh)')} AS max_soh, {_RND.format('stddev_samp(soh)')} AS std_soh,
  {_RND.format('avg(age_days)')} AS avg_age_days, {_RND.format('avg(cycle_count)')} AS avg_cycle_count,
  {_RND.format('avg(battery_capacity)')} AS avg_capacity, count(*) AS vehicles
FROM snapshot GROUP BY 1
"""

TYPE_SCORECARD_SQL = _S + f"""
, g AS (SELECT {_T} AS vehicle_type, {_RND.format('avg(soh)')} AS avg_soh, {_RND.format('stddev_samp(soh)')} AS std_soh,
          {_RND.format('avg(age_days)')} AS avg_age_days, {_RND.format('avg(cycle_count)')} AS avg_cycle_count,
          {_RND.format('avg(battery_capacity)')} AS avg_capacity, {_RND.format('avg(temperature)')} AS avg_temperature,
          count(*) AS vehicles FROM snapshot GROUP BY 1),
 s AS (SELECT *, CASE WHEN std_soh IS NOT NULL THEN avg_soh END AS health_score, 100 - std_soh AS reliability_score
       FROM g)
SELECT *, (health_score + reliability_score) / 2 AS overall_score,
  CAST(row_number() OVER (ORDER BY (health_score + reliability_score) / 2 DESC NULLS LAST, vehicle_type NULLS LAST)
       AS INTEGER) AS rank
FROM s
"""

BENCHMARK_GAPS_SQL = _S + f"""
, p AS (SELECT {_T} AS vehicle_type, avg(soh) AS performance FROM snapshot GROUP BY 1),
 t AS (SELECT 'Target SoH' AS benchmark, 90.0 AS target UNION ALL SELECT 'Warning Threshold', 85.0
       UNION ALL SELECT 'Critical Threshold', 80.0 UNION ALL SELECT 'Fleet Average', (SELECT avg(soh) FROM snapshot))
SELECT vehicle_type, benchmark, performance, CAST(target AS DOUBLE) AS target, performance - target AS gap FROM p, t
"""

HEALTH_BY_TYPE_AND_AGE_SQL = _S + f"""
, s AS (SELECT * FROM snapshot WHERE age_days IS NOT NULL),
 b AS (SELECT min(age_days) AS lo, max(age_days) AS hi FROM s),
 x AS (SELECT {_T} AS vehicle_type, soh, CASE WHEN lo = hi THEN 3
         WHEN age_days <= lo + (hi - lo) / 5.0 * 1 THEN 1 WHEN age_days <= lo + (hi - lo) / 5.0 * 2 THEN 2
         WHEN age_days <= lo + (hi - lo) / 5.0 * 3 THEN 3 WHEN age_days <= lo + (hi - lo) / 5.0 * 4 THEN 4 ELSE 5 END AS band
       FROM s, b)
SELECT vehicle_type, avg(soh) FILTER (WHERE band = 1) AS very_new, avg(soh) FILTER (WHERE band = 2) AS new,
  avg(soh) FILTER (WHERE band = 3) AS medium, avg(soh) FILTER (WHERE band = 4) AS old,
  avg(soh) FILTER (WHERE band = 5) AS very_old
FROM x GROUP BY 1
"""

REGIONAL_SUMMARY_SQL = _S + f"""
SELECT region, {_RND.format('avg(soh)')} AS avg_soh, count(*) AS vehicles,
  {_RND.format('avg(temperature)')} AS avg_temperature
FROM snapshot JOIN vehicle_regions USING (vehicle_id) GROUP BY region
"""

MAINTENANCE_WORKLOAD_SQL = MAINTENANCE_REPORT_SQL.replace("SELECT * FROM r WHERE recommendations <> ''", f"""
, w AS (SELECT * FROM r WHERE recommendations <> ''),
 g AS (SELECT {_T} AS vehicle_type, urgency FROM w)
SELECT vehicle_type, CAST(count(*) FILTER (WHERE urgency = 'High') AS BIGINT) AS high,
  CAST(count(*) FILTER (WHERE urgency = 'Medium') AS BIGINT) AS medium,
  CAST(count(*) FILTER (WHERE urgency = 'Low') AS BIGINT) AS low, count(*) AS total
FROM g GROUP BY 1
UNION ALL
SELECT 'all', CAST(count(*) FILTER (WHERE urgency = 'High') AS BIGINT),
  CAST(count(*) FILTER (WHERE urgency = 'Medium') AS BIGINT), CAST(count(*) FILTER (WHERE urgency = 'Low') AS BIGINT),
  count(*)
FROM g
""")

COMPOSITE_HEALTH_SCORE_SQL = _R.replace("WITH readings AS", "WITH readings AS", 1) + """
, g AS (SELECT vehicle_id,
          arg_max(soh, struct_pack(t := "timestamp", r := reading_id)) FILTER (WHERE soh IS NOT NULL) AS current_soh,
          CASE WHEN avg(temperature) IS NOT NULL THEN 100 - least(100, 2 * abs(avg(temperature) - 25)) END AS temperature_score,
          100 - 100 * CASE WHEN avg(voltage) <> 0 THEN stddev_samp(voltage) / avg(voltage) END AS stability_score,
          100 - 50 * avg(depth_of_discharge) AS cycle_score
        FROM readings GROUP BY vehicle_id)
SELECT *, 0.4 * current_soh + 0.2 * temperature_score + 0.2 * stability_score + 0.2 * cycle_score AS overall_score FROM g
"""

LATEST_READING_SQL = _R + """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY "timestamp" DESC, reading_id DESC) AS rn FROM readings)
WHERE rn = 1
"""
