"""Daily, weekly and monthly telemetry rollups per vehicle that later batches extend.

Every part of the stored readings has one part of daily partial results: sums,
counts, and the first and last values with their times. Partial results of late
readings merge with earlier ones, so a new batch costs one pass over its own
rows, and weeks and months are made from days. A part without partial results,
as an interrupted run leaves it, is summed by the next run.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwatch.plans.store import telemetry_ingest
from cellwatch.sources.schemas import TELEMETRY
from cellwatch.sources.sinks import append_part, list_dirs, read_current, read_parts, table_root, write_version
from cellwatch.sources.tables import CLEAN_CTE_SQL

MEANS = ["soh", "voltage", "current", "power", "temperature", "humidity", "internal_resistance", "depth_of_discharge"]
LAST = ["cycle_count", "age_days"]
FIRST = ["battery_capacity"]
FREQUENCIES = ("day", "week", "month")


def daily_partials(readings: DataFrame) -> DataFrame:
    """Sums, counts and first or last values of each vehicle's day."""
    def timed(c):
        return F.when(F.col(c).isNotNull(), F.struct("timestamp", "reading_id", F.col(c).alias("value")))

    return readings.groupBy("vehicle_id", F.to_date("timestamp").alias("day")).agg(
        F.count("*").alias("readings"), *[F.sum(c).alias(f"sum_{c}") for c in [*MEANS, "energy_consumed"]],
        *[F.count(c).alias(f"count_{c}") for c in MEANS], *[F.max(timed(c)).alias(c) for c in LAST], *[F.min(timed(c)).alias(c) for c in FIRST])


def rollup(partials: DataFrame, frequency: str) -> DataFrame:
    """One row per vehicle and period from its first to its last, empty periods included.

    ``partials`` that are dealt to tasks by vehicle are not moved again. A vehicle has
    one partial result per day and batch, however many readings it sends.
    """
    start = F.col("day") if frequency == "day" else F.trunc("day", frequency)
    merged = partials.groupBy("vehicle_id", start.alias("period_start")).agg(
        F.sum("readings").alias("readings"), *[F.try_divide(F.sum(f"sum_{c}"), F.sum(f"count_{c}")).alias(c) for c in MEANS],
        F.sum("sum_energy_consumed").alias("energy_consumed"), *[F.max(c)["value"].alias(c) for c in LAST], *[F.min(c)["value"].alias(c) for c in FIRST])
    following = F.lead("period_start").over(Window.partitionBy("vehicle_id").orderBy("period_start"))
    until_next = F.sequence("period_start", "following", F.expr(f"interval 1 {frequency}"))
    covered = F.when(F.col("following").isNull(), F.array("period_start")).otherwise(F.slice(until_next, 1, F.size(until_next) - 1))
    periods = merged.withColumn("following", following).select("*", F.explode(covered).alias("period"))

    def own(c: str) -> Column:
        return F.when(F.col("period") == F.col("period_start"), F.col(c))

    return periods.select(
        "vehicle_id", F.col("period").alias("period_start"), F.coalesce(own("readings"), F.lit(0)).cast("long").alias("readings"),
        *[own(c).alias(c) for c in MEANS], F.coalesce(own("energy_consumed"), F.lit(0.0)).alias("energy_consumed"),
        *[own(c).alias(c) for c in [*LAST, *FIRST]])


def telemetry_rollups(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Add the stored telemetry of ``data_dir`` to the rollup tables, one per frequency, and return them together.

    ``table`` is where the clean readings are kept; the rollups lie beside it.
    Readings that are stored already change nothing.
    """
    root = table or table_root(spark, "readings", data_dir)
    telemetry_ingest(spark, data_dir, root)
    partial_root = f"{root}_daily_partials"
    done = {os.path.basename(part) for part in list_dirs(spark, partial_root, "part=")}
    for part in list_dirs(spark, root, "part="):
        if os.path.basename(part) not in done:
            append_part(spark, daily_partials(spark.read.schema(TELEMETRY).parquet(part)), partial_root, name=os.path.basename(part))
    partials = read_parts(spark, partial_root).repartition("vehicle_id").persist()
    out = None
    for frequency in FREQUENCIES:
        write_version(spark, rollup(partials, frequency), f"{root}_{frequency}")
        rows = read_current(spark, f"{root}_{frequency}").select(F.lit(frequency).alias("frequency"), "*")
        out = rows if out is None else out.unionByName(rows)
    partials.unpersist()
    return out


# ---- reference SQL (DuckDB) for the query checks ------------------------------------------

TELEMETRY_ROLLUPS_SQL = CLEAN_CTE_SQL + """
, f AS (SELECT unnest(['day', 'week', 'month']) AS frequency),
r AS (SELECT frequency, CAST(date_trunc(frequency, "timestamp") AS DATE) AS period_start, struct_pack(t := "timestamp", r := reading_id) AS o, clean.*
      FROM clean, f),
g AS (SELECT frequency, vehicle_id, period_start, count(*) AS readings,
""" + "".join(f'        avg("{c}") AS "{c}",\n' for c in MEANS) + """
        sum(energy_consumed) AS energy_consumed, arg_max(cycle_count, o) FILTER (WHERE cycle_count IS NOT NULL) AS cycle_count,
        arg_max(age_days, o) FILTER (WHERE age_days IS NOT NULL) AS age_days,
        arg_min(battery_capacity, o) FILTER (WHERE battery_capacity IS NOT NULL) AS battery_capacity FROM r GROUP BY ALL),
p AS (SELECT frequency, vehicle_id, CAST(unnest(generate_series(CAST(min(period_start) AS TIMESTAMP), CAST(max(period_start) AS TIMESTAMP),
        CASE frequency WHEN 'day' THEN INTERVAL 1 DAY WHEN 'week' THEN INTERVAL 7 DAY ELSE INTERVAL 1 MONTH END)) AS DATE) AS period_start
      FROM g GROUP BY frequency, vehicle_id)
SELECT frequency, vehicle_id, period_start, coalesce(readings, 0) AS readings,
""" + "".join(f'  "{c}",\n' for c in MEANS) + """
  coalesce(energy_consumed, 0) AS energy_consumed, cycle_count, age_days, battery_capacity
FROM p LEFT JOIN g USING (frequency, vehicle_id, period_start)
"""
