"""Fleet reports over the latest snapshot: bands, KPIs, per-type tables, maintenance.

Inputs are snapshots (one row per vehicle), so every aggregate here runs on a
table whose size is the number of vehicles, after the snapshot's map-side
combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.functions.bands import (AGE_BAND_LABELS, CRITICAL, WARNING, equal_width_band,
                                       fleet_band)
from cellwatch.functions.columns import norm_type, round_half_up, safe_div

# Maintenance actions of the alert list: band -> (action, priority).
ALERT_ACTIONS = {"Critical": ("IMMEDIATE MAINTENANCE", "HIGH"),
                 "Warning": ("SCHEDULE MAINTENANCE", "MEDIUM")}


def _band_counts(warning: float, critical: float):
    s = F.col("soh")
    return [F.count_if(s > warning).alias("healthy"),
            F.count_if((s > critical) & (s <= warning)).alias("warning"),
            F.count_if(s <= critical).alias("critical")]


def health_by_type(snapshot: DataFrame, warning: float = WARNING, critical: float = CRITICAL) -> DataFrame:
    """Per normalised type: vehicles, mean soh, band counts and total capacity."""
    return (snapshot.withColumn("vehicle_type", norm_type())
            .groupBy("vehicle_type")
            .agg(F.count("*").alias("vehicles"), F.avg("soh").alias("avg_soh"),
                 *_band_counts(warning, critical),
                 F.sum("battery_capacity").alias("total_capacity")))


def kpis(snapshot: DataFrame, readings: DataFrame, warning: float = WARNING,
         critical: float = CRITICAL) -> DataFrame:
    """One row of fleet headline figures; mean temperature is over all readings."""
    snap = (snapshot.agg(F.count("*").alias("vehicles"), F.avg("soh").alias("avg_soh"),
                         *_band_counts(warning, critical),
                         F.avg("age_days").alias("avg_age_days"),
                         F.sum("battery_capacity").alias("total_capacity")))
    temp = readings.agg(F.avg("temperature").alias("avg_temperature"))
    return (snap.crossJoin(temp)
            .select("vehicles", "avg_soh", "healthy", "warning", "critical",
                    F.when(F.col("vehicles") > 0, 100.0 * F.col("healthy") / F.col("vehicles"))
                    .otherwise(0.0).alias("healthy_share"),
                    (F.col("warning") + F.col("critical")).alias("active_alerts"),
                    "avg_age_days", "total_capacity", "avg_temperature"))


def statistics(snapshot: DataFrame) -> DataFrame:
    """One row: soh spread, age, capacity, cycles and a type -> vehicles map."""
    typed = snapshot.withColumn("t", norm_type())
    per_type = typed.filter(F.col("t").isNotNull()).groupBy("t").agg(F.count("*").alias("n"))
    type_map = per_type.agg(F.map_from_entries(F.collect_list(F.struct("t", "n"))).alias("vehicles_per_type"))
    main = typed.agg(F.count("*").alias("vehicles"), F.avg("soh").alias("avg_soh"),
                     F.min("soh").alias("min_soh"), F.max("soh").alias("max_soh"),
                     F.stddev_samp("soh").alias("std_soh"), F.avg("age_days").alias("avg_age_days"),
                     F.sum("battery_capacity").alias("total_capacity"),
                     F.avg("cycle_count").alias("avg_cycle_count"))
    return main.crossJoin(type_map).select(
        "vehicles", "avg_soh", "min_soh", "max_soh", "std_soh", "avg_age_days", "total_capacity",
        "avg_cycle_count",
        F.coalesce("vehicles_per_type", F.create_map().cast("map<string,bigint>")).alias("vehicles_per_type"))


def capacity_by_type(snapshot: DataFrame) -> DataFrame:
    return (snapshot.withColumn("vehicle_type", norm_type()).groupBy("vehicle_type")
            .agg(F.avg("battery_capacity").alias("avg_capacity"),
                 F.sum("battery_capacity").alias("total_capacity"), F.count("*").alias("vehicles")))


def performance_by_type(snapshot: DataFrame) -> DataFrame:
    """Per type: soh spread and mean age, cycles, capacity; doubles to 2 decimals."""
    g = (snapshot.withColumn("vehicle_type", norm_type()).groupBy("vehicle_type")
         .agg(F.avg("soh").alias("avg_soh"), F.min("soh").alias("min_soh"),
              F.max("soh").alias("max_soh"), F.stddev_samp("soh").alias("std_soh"),
              F.avg("age_days").alias("avg_age_days"), F.avg("cycle_count").alias("avg_cycle_count"),
              F.avg("battery_capacity").alias("avg_capacity"), F.count("*").alias("vehicles")))
    doubles = ["avg_soh", "min_soh", "max_soh", "std_soh", "avg_age_days", "avg_cycle_count", "avg_capacity"]
    return g.select("vehicle_type", *[round_half_up(c, 2).alias(c) for c in doubles], "vehicles")


def type_scorecard(snapshot: DataFrame) -> DataFrame:
    """Health and reliability score per type, ranked by their average."""
    from pyspark.sql import Window
    g = (snapshot.withColumn("vehicle_type", norm_type()).groupBy("vehicle_type")
         .agg(round_half_up(F.avg("soh"), 2).alias("avg_soh"),
              round_half_up(F.stddev_samp("soh"), 2).alias("std_soh"),
              round_half_up(F.avg("age_days"), 2).alias("avg_age_days"),
              round_half_up(F.avg("cycle_count"), 2).alias("avg_cycle_count"),
              round_half_up(F.avg("battery_capacity"), 2).alias("avg_capacity"),
              round_half_up(F.avg("temperature"), 2).alias("avg_temperature"),
              F.count("*").alias("vehicles")))
    scored = (g.withColumn("health_score", F.when(F.col("std_soh").isNotNull(), F.col("avg_soh")))
              .withColumn("reliability_score", 100 - F.col("std_soh"))
              .withColumn("overall_score", (F.col("health_score") + F.col("reliability_score")) / 2))
    # One row per vehicle type: a handful of rows, so a global window is cheap here.
    w = Window.orderBy(F.col("overall_score").desc_nulls_last(), F.col("vehicle_type").asc_nulls_last())
    return scored.withColumn("rank", F.row_number().over(w).cast("int"))


def benchmark_gaps(snapshot: DataFrame, warning: float = WARNING, critical: float = CRITICAL) -> DataFrame:
    """Each type's mean soh against target 90, warning, critical and the fleet mean."""
    by_type = (snapshot.withColumn("vehicle_type", norm_type()).groupBy("vehicle_type")
               .agg(F.avg("soh").alias("performance")))
    fleet = snapshot.agg(F.avg("soh").alias("fleet_avg"))
    targets = fleet.select(F.explode(F.array(
        F.struct(F.lit("Target SoH").alias("benchmark"), F.lit(90.0).alias("target")),
        F.struct(F.lit("Warning Threshold").alias("benchmark"), F.lit(float(warning)).alias("target")),
        F.struct(F.lit("Critical Threshold").alias("benchmark"), F.lit(float(critical)).alias("target")),
        F.struct(F.lit("Fleet Average").alias("benchmark"), F.col("fleet_avg").alias("target")),
    )).alias("b")).select("b.benchmark", "b.target")
    # Four benchmark rows: a bounded, constant-size broadcast.
    return (by_type.crossJoin(F.broadcast(targets))
            .select("vehicle_type", "benchmark", "performance", "target",
                    (F.col("performance") - F.col("target")).alias("gap")))


def best_worst(snapshot: DataFrame) -> DataFrame:
    """Highest and lowest snapshot soh, ties to the smallest vehicle_id."""
    s = snapshot.filter(F.col("soh").isNotNull())
    row = F.struct("vehicle_id", "vehicle_type", "soh")
    agg = s.agg(
        F.min_by(row, F.struct((-F.col("soh")).alias("k"), F.col("vehicle_id"))).alias("best"),
        F.min_by(row, F.struct(F.col("soh"), F.col("vehicle_id"))).alias("worst"),
        F.count("*").alias("n"))
    pairs = agg.filter(F.col("n") > 0).select(F.explode(F.array(
        F.struct(F.lit("best").alias("which"), F.col("best").alias("v")),
        F.struct(F.lit("worst").alias("which"), F.col("worst").alias("v")))).alias("p"))
    return pairs.select("p.which", "p.v.vehicle_id", "p.v.vehicle_type", "p.v.soh")


def alerts(snapshot: DataFrame, warning: float = WARNING, critical: float = CRITICAL) -> DataFrame:
    """Vehicles in Warning or Critical with the action and priority to take."""
    band = fleet_band("soh", warning, critical)
    out = snapshot.withColumn("status", band).filter(F.col("status").isin("Warning", "Critical"))
    action = F.when(F.col("status") == "Critical", ALERT_ACTIONS["Critical"][0]).otherwise(ALERT_ACTIONS["Warning"][0])
    priority = F.when(F.col("status") == "Critical", ALERT_ACTIONS["Critical"][1]).otherwise(ALERT_ACTIONS["Warning"][1])
    return out.select("vehicle_id", "vehicle_type", "soh", "status", action.alias("action"),
                      priority.alias("priority"))


def maintenance_recommendations(snapshot: DataFrame, warning: float = WARNING,
                                critical: float = CRITICAL) -> DataFrame:
    """Recommendations joined by '; ' with an urgency; vehicles with none are omitted."""
    s, t = F.col("soh"), F.col("temperature")
    parts = F.array(
        F.when(s <= critical, "Battery replacement required").when(s <= warning, "Battery inspection recommended"),
        F.when(t > 40, "Cooling system check").when(t < 0, "Heating system check"),
        F.when(F.col("cycle_count") > 5000, "High-cycle maintenance check"),
        F.when(F.col("age_days") > 1000, "Comprehensive inspection due to age"))
    urgency = F.when(s <= critical, "High").when(s <= warning, "Medium").otherwise("Low")
    return (snapshot.select("vehicle_id", "vehicle_type", "soh",
                            F.concat_ws("; ", F.array_compact(parts)).alias("recommendations"),
                            urgency.alias("urgency"))
            .filter(F.col("recommendations") != ""))


def maintenance_workload(report: DataFrame) -> DataFrame:
    """Report rows per urgency, per normalised type and for 'all', zeros filled."""
    counts = [F.count_if(F.col("urgency") == u).alias(u.lower()) for u in ("High", "Medium", "Low")]
    typed = report.withColumn("vehicle_type", norm_type())
    per_type = typed.groupBy("vehicle_type").agg(*counts)
    overall = typed.agg(*counts).select(F.lit("all").alias("vehicle_type"), "high", "medium", "low")
    return (per_type.unionByName(overall)
            .withColumn("total", F.col("high") + F.col("medium") + F.col("low")))


def power_per_capacity(snapshot: DataFrame) -> DataFrame:
    cap = F.col("battery_capacity")
    value = F.when(cap > 0, F.abs(F.col("power")) / cap).otherwise(F.lit(0.0))
    return snapshot.select("vehicle_id", "vehicle_type", value.alias("power_per_capacity"))


def vehicle_summary(snapshot: DataFrame, warning: float = WARNING, critical: float = CRITICAL) -> DataFrame:
    """Every vehicle's state and band, numbered worst soh first (ties by vehicle_id)."""
    from cellwatch.operators.ordering import positions, value_buckets
    base = snapshot.select("vehicle_id", "vehicle_type", "soh", "age_days", "battery_capacity",
                           "cycle_count", "temperature", fleet_band("soh", warning, critical).alias("status"))
    bucketed = value_buckets(base, "soh")
    return positions(bucketed, [], [F.col("soh").asc_nulls_last(), F.col("vehicle_id").asc()],
                     "position").drop("_b", "_n")


def health_by_type_and_age(snapshot: DataFrame) -> DataFrame:
    """Mean snapshot soh per type and equal-width age band (pivoted, empty cells null)."""
    s = snapshot.filter(F.col("age_days").isNotNull())
    bounds = s.agg(F.min("age_days").alias("lo"), F.max("age_days").alias("hi"))
    # One row of bounds: a constant-size broadcast.
    banded = (s.crossJoin(F.broadcast(bounds))
              .withColumn("band", equal_width_band(F.col("age_days").cast("double"), "lo", "hi"))
              .withColumn("vehicle_type", norm_type()))
    aggs = [F.avg(F.when(F.col("band") == i, F.col("soh"))).alias(label)
            for i, label in enumerate(AGE_BAND_LABELS, start=1)]
    return banded.groupBy("vehicle_type").agg(*aggs)


def regional_summary(snapshot: DataFrame, regions: DataFrame) -> DataFrame:
    joined = snapshot.join(regions.select("vehicle_id", "region"), "vehicle_id", "inner")
    return (joined.groupBy("region")
            .agg(round_half_up(F.avg("soh"), 2).alias("avg_soh"), F.count("*").alias("vehicles"),
                 round_half_up(F.avg("temperature"), 2).alias("avg_temperature")))


def composite_health(readings: DataFrame) -> DataFrame:
    """Weighted health score per vehicle from its whole history."""
    from cellwatch.operators.snapshot import event_order
    g = readings.groupBy("vehicle_id").agg(
        F.max_by("soh", F.when(F.col("soh").isNotNull(), event_order())).alias("current_soh"),
        F.avg("temperature").alias("mt"), F.stddev_samp("voltage").alias("sv"),
        F.avg("voltage").alias("mv"), F.avg("depth_of_discharge").alias("md"))
    temperature = F.when(F.col("mt").isNotNull(), 100 - F.least(F.lit(100.0), 2 * F.abs(F.col("mt") - 25)))
    stability = 100 - 100 * safe_div("sv", "mv")
    cycle = 100 - 50 * F.col("md")
    out = g.select("vehicle_id", "current_soh", temperature.alias("temperature_score"),
                   stability.alias("stability_score"), cycle.alias("cycle_score"))
    overall = (0.4 * F.col("current_soh") + 0.2 * F.col("temperature_score")
               + 0.2 * F.col("stability_score") + 0.2 * F.col("cycle_score"))
    return out.withColumn("overall_score", overall)
