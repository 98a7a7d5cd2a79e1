"""Streaming jobs over the stored tables read as file streams.

Each job runs with ``trigger(availableNow=True)``: it processes everything
present, records its progress in a checkpoint below the shared folder and
stops. Started again with the same ``out_dir`` it resumes from the checkpoint
and processes only new files, so stops and restarts neither lose nor repeat
rows. Every job returns the final result read back from its sink.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.functions.bands import CRITICAL, WARNING, alert_band
from cellwatch.operators import fleet, ingest
from cellwatch.operators.snapshot import event_order
from cellwatch.plans.fleet_store import dedup_predictions
from cellwatch.session import job_dir
from cellwatch.sources.schemas import SNAPSHOT_VALUE_COLUMNS, TELEMETRY_COLUMNS
from cellwatch.sources.sinks import read_current, write_version
from cellwatch.sources.store import LOG_COLUMNS
from cellwatch.streaming.common import (as_event_time, committed, first_arrivals, run_available, table_stream,
                                        write_batch)

MONITOR_LATENESS = "10 days"


def _root(spark, job, out_dir):
    return out_dir or job_dir(spark, job)


def telemetry_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated readings, exactly once per reading_id, plus a quarantine stream."""
    root = _root(spark, "telemetry_stream_ingest", out_dir)
    clean_root, bad_root = os.path.join(root, "readings"), os.path.join(root, "quarantine")

    def process(batch: DataFrame, batch_id: int) -> None:
        checked = ingest.with_reason(batch)
        good = (checked.filter(F.col("reason").isNull()).select(*TELEMETRY_COLUMNS)
                .dropDuplicates(["reading_id"]).withColumn("event_date", F.to_date("timestamp")))
        # Copies share the event date, so only the stored partitions of this batch's dates are compared.
        seen = committed(spark, clean_root, before=batch_id)
        if seen is not None:
            dates = [r[0] for r in good.select("event_date").distinct().collect()]
            seen = seen.filter(F.col("event_date").isin(dates))
            good = good.join(seen.select("event_date", "reading_id"), ["event_date", "reading_id"], "left_anti")
        write_batch(good, clean_root, batch_id, ["event_date"])
        bad = checked.filter(F.col("reason").isNotNull()).dropDuplicates(["reading_id", "reason"])
        seen_bad = committed(spark, bad_root, before=batch_id)
        if seen_bad is not None:
            bad = bad.join(seen_bad.select("reading_id").distinct(), "reading_id", "left_anti")
        write_batch(bad, bad_root, batch_id)

    q = (table_stream(spark, data_dir, "telemetry").writeStream.foreachBatch(process)
         .option("checkpointLocation", os.path.join(root, "_checkpoint"))
         .trigger(availableNow=True).start())
    run_available(q)
    out = committed(spark, clean_root)
    return out.select(*TELEMETRY_COLUMNS)


def live_alerts_stream(spark: SparkSession, data_dir: str, warning: float = WARNING, critical: float = CRITICAL,
                       out_dir: str | None = None) -> DataFrame:
    """Append an alert for each logged prediction below the warning threshold, once per prediction, however late it comes."""
    root = _root(spark, "live_alerts_stream", out_dir)
    alerts_root = os.path.join(root, "alerts")

    def alerts_of(preds: DataFrame) -> DataFrame:
        return preds.filter(F.col("predicted_soh") < warning).select(
            "prediction_id", "vehicle_id", "model_name", "predicted_soh", "prediction_timestamp",
            alert_band("predicted_soh", warning, critical).alias("band"))

    def process(batch: DataFrame, batch_id: int) -> None:
        # Copies share the prediction's day, so only the stored alerts of this batch's days are compared.
        alerts = alerts_of(batch).dropDuplicates(["prediction_id"]).withColumn("date", F.to_date("prediction_timestamp"))
        seen = committed(spark, alerts_root, before=batch_id)
        if seen is not None:
            seen = seen.where(F.col("date").isin([r[0] for r in alerts.select("date").distinct().collect()]))
            alerts = alerts.join(seen.select("date", "prediction_id"), ["date", "prediction_id"], "left_anti")
        write_batch(alerts, alerts_root, batch_id, ["date"])

    preds = table_stream(spark, data_dir, "prediction_log")
    run_available(preds.writeStream.foreachBatch(process).option("checkpointLocation", os.path.join(root, "_checkpoint"))
                  .trigger(availableNow=True).start())
    columns = alerts_of(preds).schema
    alerts = committed(spark, alerts_root)
    return spark.createDataFrame([], columns) if alerts is None else alerts.select(*columns.names)


def _merge_rows(spark: SparkSession, table: str, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Replace the rows of ``keys`` present in ``updates`` and write a new version."""
    current = read_current(spark, table)
    merged = updates if current is None else current.join(updates.select(*keys), keys, "left_anti") \
        .unionByName(updates.select(*current.columns))
    write_version(spark, merged, table)
    return read_current(spark, table)


def trailing_hour_monitor(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One-hour windows every 15 minutes of fleet means, updated as readings arrive.

    Readings more than 10 days behind the newest event time may be dropped; the
    watermark also lets Spark discard the state of windows that can no longer change.
    """
    root = _root(spark, "trailing_hour_monitor", out_dir)
    table = os.path.join(root, "windows")
    readings = ingest.with_reason(table_stream(spark, data_dir, "telemetry")).filter(F.col("reason").isNull())
    readings = readings.withColumn("_et", as_event_time("timestamp")).withWatermark("_et", MONITOR_LATENESS)
    readings = readings.dropDuplicatesWithinWatermark(["reading_id"])
    windows = (readings.groupBy(F.window("_et", "1 hour", "15 minutes").alias("w"))
               .agg(F.count("*").alias("readings"), F.size(F.collect_set("vehicle_id")).cast("long").alias("vehicles"),
                    F.avg("soh").alias("avg_soh"), F.avg("temperature").alias("avg_temperature"),
                    F.avg("power").alias("avg_power")))
    rows = windows.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                          F.col("w.end").cast("timestamp_ntz").alias("window_end"),
                          "readings", "vehicles", "avg_soh", "avg_temperature", "avg_power")

    def process(batch: DataFrame, batch_id: int) -> None:
        _merge_rows(spark, table, batch, ["window_start"])

    q = (rows.writeStream.outputMode("update").foreachBatch(process)
         .option("checkpointLocation", os.path.join(root, "_checkpoint"))
         .trigger(availableNow=True).start())
    run_available(q)
    return read_current(spark, table)


def live_fleet_snapshot(spark: SparkSession, data_dir: str, warning: float = WARNING, critical: float = CRITICAL,
                        out_dir: str | None = None) -> DataFrame:
    """Each vehicle's latest known state kept as streaming state; fleet KPIs written per update."""
    root = _root(spark, "live_fleet_snapshot", out_dir)
    table, kpi_root = os.path.join(root, "snapshot"), os.path.join(root, "kpis")
    readings = ingest.with_reason(table_stream(spark, data_dir, "telemetry")).filter(F.col("reason").isNull())
    readings = first_arrivals(readings)
    order = event_order()
    aggs = [F.max("timestamp").alias("timestamp"),
            *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in SNAPSHOT_VALUE_COLUMNS],
            F.sum("temperature").alias("_tsum"), F.count("temperature").alias("_tcnt")]
    # One state row per vehicle; event order inside max_by keeps a late reading from
    # replacing a newer value, and the temperature totals feed the fleet-wide mean.
    state = readings.groupBy("vehicle_id").agg(*aggs)

    def process(batch: DataFrame, batch_id: int) -> None:
        snap = _merge_rows(spark, table, batch, ["vehicle_id"])
        temps = snap.agg((F.sum("_tsum") / F.sum("_tcnt")).alias("temperature"))
        kpi = fleet.kpis(snap, temps, warning, critical)
        write_batch(kpi, kpi_root, batch_id)

    q = (state.writeStream.outputMode("update").foreachBatch(process)
         .option("checkpointLocation", os.path.join(root, "_checkpoint"))
         .trigger(availableNow=True).start())
    run_available(q)
    return read_current(spark, table).select("vehicle_id", "timestamp", *SNAPSHOT_VALUE_COLUMNS)


def prediction_log_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append predictions to the date-partitioned log, skipping (vehicle, time) keys already logged."""
    root = _root(spark, "prediction_log_stream", out_dir)
    log_root = os.path.join(root, "log")

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = dedup_predictions(batch.select(*LOG_COLUMNS)).withColumn("date", F.to_date("prediction_timestamp"))
        seen = committed(spark, log_root, before=batch_id)
        if seen is not None:
            dates = [r[0] for r in rows.select("date").distinct().collect()]
            seen = seen.filter(F.col("date").isin(dates))
            rows = rows.join(seen.select("date", "vehicle_id", "prediction_timestamp"),
                             ["date", "vehicle_id", "prediction_timestamp"], "left_anti")
        write_batch(rows, log_root, batch_id, ["date"])

    q = (table_stream(spark, data_dir, "prediction_log").writeStream.foreachBatch(process)
         .option("checkpointLocation", os.path.join(root, "_checkpoint"))
         .trigger(availableNow=True).start())
    run_available(q)
    return committed(spark, log_root).select(*LOG_COLUMNS, "date")
