"""Vehicle dossiers: what workshop and fleet manager need to know of each vehicle, in one row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.functions.bands import CRITICAL, WARNING
from cellwatch.functions.columns import norm_type
from cellwatch.operators import anomalies, evaluation, fleet, history
from cellwatch.operators.ingest import clean_rows
from cellwatch.operators.snapshot import latest_snapshot
from cellwatch.plans.fleet_store import merged_profiles
from cellwatch.plans.models import scored_predictions
from cellwatch.session import job_dir, saved
from cellwatch.sources.sinks import write_parquet
from cellwatch.sources.tables import load_readings, read_table


def monthly_health(readings: DataFrame) -> DataFrame:
    """Readings, mean, lowest and last soh of each vehicle and month."""
    last = F.max_by("soh", F.when(F.col("soh").isNotNull(), F.struct("timestamp", "reading_id")))
    return readings.groupBy("vehicle_id", F.trunc("timestamp", "month").alias("month")).agg(
        F.count("*").alias("readings"), F.avg("soh").alias("mean_soh"), F.min("soh").alias("lowest_soh"), last.alias("last_soh"))


def vehicle_dossier(spark: SparkSession, data_dir: str, warning: float = WARNING, critical: float = CRITICAL, out_dir: str | None = None) -> DataFrame:
    """State, wear, anomalies, prediction accuracy and maintenance due of every vehicle in telemetry.

    ``type_gap`` compares a vehicle's soh with the mean of its type. The monthly
    health history of all vehicles is written beside the dossiers.
    """
    root = out_dir or job_dir(spark, "vehicle_dossier")
    readings = saved(load_readings(spark, data_dir))
    clean = clean_rows(read_table(spark, data_dir, "telemetry"))
    snapshot = saved(latest_snapshot(readings))
    vehicles = snapshot.select("vehicle_id", norm_type().alias("vehicle_type"), "soh", "age_days")
    means = vehicles.groupBy(F.col("vehicle_type").alias("type")).agg(F.avg("soh").alias("type_soh"))
    events = anomalies.anomaly_feed(readings).groupBy("vehicle_id").agg(F.count("*").alias("anomalies"), F.count_if(F.col("severity") == "High").alias("high_anomalies"))
    no_profiles = spark.createDataFrame([], read_table(spark, data_dir, "vehicle_profiles").schema).withColumn("profile_ids", F.array("profile_id"))
    parts = [
        read_table(spark, data_dir, "vehicle_regions").select("vehicle_id", "depot_code"),
        merged_profiles(no_profiles, read_table(spark, data_dir, "vehicle_profiles")).select("vehicle_id", "usage_pattern"),
        history.degradation(clean).select("vehicle_id", "annual_rate", "remaining_years"),
        fleet.composite_health(readings).select("vehicle_id", "overall_score"),
        events,
        evaluation.error_per_vehicle(scored_predictions(spark, data_dir)).select("vehicle_id", F.col("mean_error").alias("prediction_error")),
        fleet.maintenance_recommendations(snapshot, warning, critical).select("vehicle_id", "recommendations", "urgency"),
    ]
    rows = vehicles.join(means, F.col("vehicle_type").eqNullSafe(F.col("type")), "left")
    for part in parts:
        rows = rows.join(part, "vehicle_id", "left")
    rows = rows.select("vehicle_id", "vehicle_type", "depot_code", "usage_pattern", "soh", (F.col("soh") - F.col("type_soh")).alias("type_gap"), "age_days",
                       "annual_rate", "remaining_years", "overall_score", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("anomalies", "high_anomalies")],
                       "prediction_error", "recommendations", "urgency")
    write_parquet(spark, monthly_health(clean), "vehicle_dossier", f"{root}/history")
    return spark.read.parquet(write_parquet(spark, rows, "vehicle_dossier", f"{root}/dossiers"))
