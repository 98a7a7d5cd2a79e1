"""Fleet planning: the filtered dashboard report, health by usage cohort and battery replacements per depot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.functions.bands import CRITICAL, WARNING
from cellwatch.operators import fleet
from cellwatch.operators.history import degradation
from cellwatch.operators.ingest import clean_rows
from cellwatch.operators.profile import histogram_by
from cellwatch.operators.sequence import carry_forward, with_positions
from cellwatch.operators.snapshot import filter_readings, latest_snapshot
from cellwatch.plans.history import DEGRADATION_METRICS_SQL
from cellwatch.session import job_dir
from cellwatch.sources.sinks import write_csv, write_parquet
from cellwatch.sources.tables import CLEAN_CTE_SQL, read_table

BEFORE_ALL = "1900-01-01 00:00:00"
PROFILE_TIE = -(1 << 62)   # profile versions sort before readings taken at the same instant
PLANNED_YEARS = 10


def _headline(groups, warning: float, critical: float) -> DataFrame:
    soh, vehicles = F.col("soh"), F.count("*")
    healthy = F.count_if(soh > warning)
    return groups.agg(
        vehicles.alias("vehicles"), F.avg("soh").alias("avg_soh"), healthy.alias("healthy"),
        F.count_if((soh > critical) & (soh <= warning)).alias("warning"), F.count_if(soh <= critical).alias("critical"),
        F.coalesce(F.try_divide(100.0 * healthy, vehicles), F.lit(0.0)).alias("healthy_share"), F.avg("age_days").alias("avg_age_days"),
        F.coalesce(F.sum("battery_capacity"), F.lit(0.0)).alias("total_capacity"),
        F.try_divide(F.sum("temperature_sum"), F.sum("temperature_count")).alias("avg_temperature"))


def fleet_dashboard_report(spark: SparkSession, data_dir: str, types: Sequence[str] | None = ("car", "bus", "truck"),
                           soh_range: tuple[float, float] | None = (75, 98), age_range: tuple[float, float] | None = (365, 1460),
                           date_range: tuple[str, str] | None = ("2025-02-01", "2025-05-31"), warning: float = WARNING,
                           critical: float = CRITICAL, out_dir: str | None = None) -> DataFrame:
    """Headline figures per vehicle type and for 'all', over the readings that pass the filters; None leaves a filter out.

    The vehicle list (worst health first), the maintenance report (CSV) and a
    histogram of battery capacity per type are written under the same filters.
    """
    root = out_dir or job_dir(spark, "fleet_dashboard_report")
    readings = filter_readings(clean_rows(read_table(spark, data_dir, "telemetry")), types, soh_range, age_range, date_range)
    state = latest_snapshot(readings, more=[F.sum("temperature").alias("temperature_sum"), F.count("temperature").alias("temperature_count")])
    state = spark.read.parquet(write_parquet(spark, state, "fleet_dashboard_report", f"{root}/snapshot"))
    write_parquet(spark, fleet.vehicle_summary(state, warning, critical), "fleet_dashboard_report", f"{root}/vehicles")
    write_csv(spark, fleet.maintenance_recommendations(state, warning, critical), "fleet_dashboard_report", f"{root}/maintenance")
    write_parquet(spark, histogram_by(state, "battery_capacity", "vehicle_type"), "fleet_dashboard_report", f"{root}/capacity_histogram")
    overall = _headline(state.groupBy(), warning, critical).select(F.lit("all").alias("vehicle_type"), "*")
    return _headline(state.groupBy("vehicle_type"), warning, critical).unionByName(overall)


def usage_cohorts(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Mean health per usage pattern, vehicle type and year of age, every vehicle weighing the same.

    A reading belongs to the profile version in force at its time, or to the first
    version if it is older than that. Versions and readings form one ordered
    stream per vehicle, along which the last version is carried forward.
    """
    version = F.struct("usage_pattern", "vehicle_type")
    versions = profiles.select("vehicle_id", F.col("created_at").alias("timestamp"),
                               (F.col("profile_id") + F.lit(PROFILE_TIE)).alias("reading_id"), version.alias("profile"))
    first = profiles.groupBy("vehicle_id").agg(F.min_by(version, F.struct("created_at", "profile_id")).alias("profile")).select(
        "vehicle_id", F.lit(BEFORE_ALL).cast("timestamp_ntz").alias("timestamp"), F.lit(PROFILE_TIE).alias("reading_id"), "profile")
    used = readings.where("soh is not null and age_days is not null").select("vehicle_id", "timestamp", "reading_id", "soh", "age_days")
    events = used.unionByName(versions.unionByName(first), allowMissingColumns=True)
    placed = carry_forward(with_positions(events), ["profile"]).where("soh is not null")
    per_vehicle = placed.groupBy(
        F.col("profile_filled.usage_pattern").alias("usage_pattern"), F.col("profile_filled.vehicle_type").alias("vehicle_type"),
        F.floor(F.col("age_days") / 365).cast("int").alias("age_year"), "vehicle_id").agg(F.avg("soh").alias("soh"), F.count("*").alias("n"))
    return per_vehicle.groupBy("usage_pattern", "vehicle_type", "age_year").agg(
        F.count("*").alias("vehicles"), F.sum("n").alias("readings"), F.avg("soh").alias("avg_soh"))


def health_by_usage_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """How battery health falls with age under each usage pattern."""
    return usage_cohorts(clean_rows(read_table(spark, data_dir, "telemetry")), read_table(spark, data_dir, "vehicle_profiles"))


def replacement_plan(spark: SparkSession, data_dir: str, planned_years: int = PLANNED_YEARS) -> DataFrame:
    """Batteries and capacity that fall due per depot and coming year; a null year is beyond the plan."""
    readings = clean_rows(read_table(spark, data_dir, "telemetry"))
    capacity = latest_snapshot(readings.select("vehicle_id", "timestamp", "reading_id", "battery_capacity")).select("vehicle_id", "battery_capacity")
    depots = read_table(spark, data_dir, "vehicle_regions").select("vehicle_id", "depot_code")
    remaining = F.col("remaining_years")
    years = F.when(F.col("last_soh") <= 80, 0).when(remaining <= planned_years, F.floor(remaining)).cast("int")
    return (degradation(readings).join(capacity, "vehicle_id", "left").join(depots, "vehicle_id", "left")
            .groupBy("depot_code", years.alias("years_left"))
            .agg(F.count("*").alias("batteries"), F.coalesce(F.sum("battery_capacity"), F.lit(0.0)).alias("capacity_kwh")))


# ---- reference SQL (DuckDB) for the query checks ------------------------------------------

FLEET_DASHBOARD_REPORT_SQL = CLEAN_CTE_SQL + """
, f AS (SELECT * FROM clean WHERE vehicle_type IN ('car', 'bus', 'truck') AND soh BETWEEN 75 AND 98 AND age_days BETWEEN 365 AND 1460
        AND CAST("timestamp" AS DATE) BETWEEN DATE '2025-02-01' AND DATE '2025-05-31'),
s AS (SELECT vehicle_id, arg_max(vehicle_type, struct_pack(t := "timestamp", r := reading_id)) AS vehicle_type,
        arg_max(soh, struct_pack(t := "timestamp", r := reading_id)) AS soh,
        arg_max(age_days, struct_pack(t := "timestamp", r := reading_id)) AS age_days,
        arg_max(battery_capacity, struct_pack(t := "timestamp", r := reading_id)) FILTER (WHERE battery_capacity IS NOT NULL) AS cap,
        sum(temperature) AS ts, count(temperature) AS tn FROM f GROUP BY vehicle_id),
g AS (SELECT vehicle_type, soh, age_days, cap, ts, tn FROM s UNION ALL SELECT 'all', soh, age_days, cap, ts, tn FROM s)
SELECT vehicle_type, count(*) AS vehicles, avg(soh) AS avg_soh, count(*) FILTER (WHERE soh > 85) AS healthy,
  count(*) FILTER (WHERE soh > 80 AND soh <= 85) AS warning, count(*) FILTER (WHERE soh <= 80) AS critical,
  100.0 * count(*) FILTER (WHERE soh > 85) / count(*) AS healthy_share, avg(age_days) AS avg_age_days,
  coalesce(sum(cap), 0) AS total_capacity, sum(ts) / sum(tn) AS avg_temperature
FROM g GROUP BY vehicle_type
"""

HEALTH_BY_USAGE_COHORT_SQL = CLEAN_CTE_SQL + """
, r AS (SELECT * FROM clean WHERE soh IS NOT NULL AND age_days IS NOT NULL),
now AS (SELECT r.reading_id, arg_max(struct_pack(u := p.usage_pattern, v := p.vehicle_type), struct_pack(c := p.created_at, i := p.profile_id)) AS x
        FROM r JOIN vehicle_profiles p ON p.vehicle_id = r.vehicle_id AND p.created_at <= r."timestamp" GROUP BY 1),
first AS (SELECT vehicle_id, arg_min(struct_pack(u := usage_pattern, v := vehicle_type), struct_pack(c := created_at, i := profile_id)) AS x
          FROM vehicle_profiles GROUP BY 1),
v AS (SELECT coalesce(now.x, first.x) AS x, CAST(floor(age_days / 365) AS INTEGER) AS age_year, r.vehicle_id, avg(soh) AS soh, count(*) AS n
      FROM r LEFT JOIN now USING (reading_id) LEFT JOIN first ON first.vehicle_id = r.vehicle_id GROUP BY ALL)
SELECT x.u AS usage_pattern, x.v AS vehicle_type, age_year, count(*) AS vehicles, CAST(sum(n) AS BIGINT) AS readings, avg(soh) AS avg_soh
FROM v GROUP BY ALL
"""

REPLACEMENT_PLAN_SQL = f"""
WITH d AS ({DEGRADATION_METRICS_SQL}),
k AS (SELECT vehicle_id, arg_max(battery_capacity, struct_pack(t := "timestamp", r := reading_id)) FILTER (WHERE battery_capacity IS NOT NULL) AS cap
      FROM ({CLEAN_CTE_SQL} SELECT * FROM clean) GROUP BY 1)
SELECT depot_code, CAST(CASE WHEN last_soh <= 80 THEN 0 WHEN remaining_years <= 10 THEN floor(remaining_years) END AS INTEGER) AS years_left,
  count(*) AS batteries, coalesce(sum(cap), 0) AS capacity_kwh
FROM d LEFT JOIN k USING (vehicle_id) LEFT JOIN vehicle_regions USING (vehicle_id) GROUP BY ALL
"""
