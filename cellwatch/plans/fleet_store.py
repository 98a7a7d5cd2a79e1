"""Jobs on the fleet store: load raw tables, keep saved models, log predictions, run the nightly scoring."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable
from statistics import NormalDist

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.functions.bands import CRITICAL, WARNING, alert_band
from cellwatch.functions.columns import round_half_up
from cellwatch.operators import fleet, ingest
from cellwatch.operators import models as M
from cellwatch.operators import registry as R
from cellwatch.operators.snapshot import latest_reading, latest_snapshot
from cellwatch.session import job_dir, job_dir_below, saved
from cellwatch.sources.sinks import path_exists, rename, write_csv
from cellwatch.sources.store import LOG_COLUMNS, Store, open_store
from cellwatch.sources.tables import CLEAN_CTE_SQL, nulls_for_nan, read_table

LOG_KEYS = ["vehicle_id", "prediction_timestamp"]
LEAST_SOH, MOST_SOH, LOSS_PER_DAY = 70.0, 100.0, 0.01


def dedup_predictions(batch: DataFrame) -> DataFrame:
    """One row per vehicle and prediction time: the smallest prediction_id."""
    others = [c for c in LOG_COLUMNS if c not in LOG_KEYS]
    first = batch.groupBy(*LOG_KEYS).agg(F.min_by(F.struct(*others), "prediction_id").alias("first"))
    return first.select(*[c if c in LOG_KEYS else f"first.{c}" for c in LOG_COLUMNS])


def merged_profiles(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The newest profile of each vehicle with the ids of all versions seen, so that a version counts once however often it comes."""
    rows = stored.unionByName(incoming.withColumn("profile_ids", F.array("profile_id")))
    columns = [c for c in incoming.columns if c != "vehicle_id"]
    newest = F.max_by(F.struct(*columns), F.struct("created_at", "profile_id")).alias("newest")
    ids = F.array_sort(F.array_distinct(F.flatten(F.collect_list("profile_ids")))).alias("profile_ids")
    return rows.groupBy("vehicle_id").agg(newest, ids).select(*["vehicle_id" if c == "vehicle_id" else f"newest.{c}" for c in incoming.columns], "profile_ids")


def load(store: Store, data_dir: str, tables: tuple[str, ...]) -> None:
    """Take the raw ``tables`` of ``data_dir`` into the store, all at once. Rows it holds already are skipped."""
    spark, add, drop = store.spark, {}, {}
    if "telemetry" in tables:
        raw = read_table(spark, data_dir, "telemetry")
        add["telemetry"] = store.new_rows("telemetry", saved(ingest.clean_rows(raw)), ["reading_id"])
        add["quarantine"] = store.new_rows("quarantine", saved(ingest.quarantined_rows(raw)), ["reading_id", "reason"])
    if "vehicle_profiles" in tables:
        # The stored dimension is read by the job that replaces it, so the result is saved first.
        merged = saved(merged_profiles(store.read("vehicle_profiles"), read_table(spark, data_dir, "vehicle_profiles")))
        if not merged.groupBy("vehicle_id").count().where("count > 1").isEmpty():
            raise ValueError("the profile dimension would hold a vehicle_id twice")
        add["vehicle_profiles"], drop["vehicle_profiles"] = merged, None
    if "model_results" in tables:
        add["model_results"] = store.new_rows("model_results", read_table(spark, data_dir, "model_results"), ["result_id"])
    if "prediction_log" in tables:
        batch = dedup_predictions(nulls_for_nan(read_table(spark, data_dir, "prediction_log").select(*LOG_COLUMNS)))
        add["prediction_log"] = store.new_rows("prediction_log", saved(batch), LOG_KEYS)
    add = {name: saved(rows) for name, rows in add.items()}
    if changed := {name: rows for name, rows in add.items() if name in drop or not rows.isEmpty()}:
        store.change(changed, drop)


def store_build(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load every raw table into a store and report, per table, what was kept.

    ``received`` counts the raw rows, ``rejected`` the readings that failed
    validation, ``merged`` the copies and older versions. Rows that name a vehicle
    or a model which the store lacks are counted and kept. Without ``store`` a new
    one is built. A failed load leaves every table as it was.
    """
    kept = open_store(spark, data_dir, store or job_dir(spark, "store_build"))
    load(kept, data_dir, ("telemetry", "vehicle_profiles", "model_results", "prediction_log"))
    readings, profiles, models, log = (kept.read(t) for t in ("telemetry", "vehicle_profiles", "model_results", "prediction_log"))
    vehicles = {"telemetry": profiles.select("vehicle_id"), "vehicle_profiles": readings.select("vehicle_id").distinct()}
    vehicles["prediction_log"] = vehicles["vehicle_profiles"]
    rejected = ingest.with_reason(read_table(spark, data_dir, "telemetry")).where("reason is not null").agg(F.count_distinct("reading_id").alias("rejected"))
    rows = []
    for name, table in (("telemetry", readings), ("vehicle_profiles", profiles), ("model_results", models), ("prediction_log", log)):
        row = (read_table(spark, data_dir, name).agg(F.count("*").alias("received")).crossJoin(table.agg(F.count("*").alias("stored")))
               .crossJoin(rejected if name == "telemetry" else spark.range(1).select(F.lit(0).cast("long").alias("rejected"))))
        unknown = [F.lit(None).cast("long").alias("unknown_vehicle"), F.lit(None).cast("long").alias("unknown_model")]
        if name in vehicles:
            row = row.crossJoin(table.join(vehicles[name], "vehicle_id", "left_anti").agg(F.count("*").alias("unknown_vehicle")))
            unknown[0] = F.col("unknown_vehicle")
        if name == "prediction_log":
            row = row.crossJoin(table.join(models.select("run_id", "model_name"), ["run_id", "model_name"], "left_anti").agg(F.count("*").alias("unknown_model")))
            unknown[1] = F.col("unknown_model")
        rows.append(row.select(F.lit(name).alias("table_name"), "received", "stored", "rejected",
                               (F.col("received") - F.col("stored") - F.col("rejected")).alias("merged"), *unknown))
    return rows[0].unionByName(rows[1]).unionByName(rows[2]).unionByName(rows[3])


def saved_pipeline(store: Store, model_path: str, train: Callable[[], PipelineModel]) -> PipelineModel:
    """The fitted pipeline at ``model_path`` in the store; if there is none, ``train`` makes it and it is saved there."""
    path = os.path.join(store.root, model_path.lstrip("/"))
    if path_exists(store.spark, path):
        return PipelineModel.load(path)
    model = train()
    staging = os.path.join(store.root, "staging", uuid.uuid4().hex)
    model.write().save(staging)
    rename(store.spark, staging, path)
    return model


def registered_pipeline(store: Store, model_name: str, model_path: str, readings: DataFrame) -> PipelineModel | None:
    """The saved form of a registered model; a tree model without one is trained on ``readings`` once.

    None for other kinds of models, which cannot be trained here.
    """
    if model_name not in M.TREE_MODELS:
        return None
    rows = M.prepared(M.model_frame(readings.where("soh is not null")))
    return saved_pipeline(store, model_path, lambda: M.pipeline(model_name).fit(saved(rows)))


def register_run(store: Store, models: DataFrame) -> None:
    """Append the rows of a new training run to the registry; readers derive the active flag from the greatest run_id."""
    store.change({"model_results": saved(models)})


def expire(store: Store, cutoff: dt.datetime) -> None:
    """Remove predictions made before ``cutoff``, and registry rows older than it that are not of the newest run.

    Only days up to the cutoff are touched: whole days go, and the rows to keep of the last one are written anew.
    """
    days = {name: store.days_until(name, cutoff.date()) for name in ("prediction_log", "model_results")}
    newest = store.read("model_results").agg(F.max("run_id").alias("newest"))
    log = store.read("prediction_log", days["prediction_log"]).where(F.col("prediction_timestamp") >= F.lit(cutoff).cast("timestamp_ntz"))
    models = (store.read("model_results", days["model_results"]).crossJoin(F.broadcast(newest))
              .where((F.col("created_at") >= F.lit(cutoff).cast("timestamp_ntz")) | (F.col("run_id") == F.col("newest"))))
    if any(days.values()):
        store.change({"prediction_log": log, "model_results": models}, days)


def log_predictions(store: Store, rows: DataFrame, warning: float = WARNING, critical: float = CRITICAL) -> None:
    """Append scored rows to the prediction log and raise their alerts, as one step.

    A vehicle's prediction for a time that is logged already is skipped, so the
    same rows can be logged again after a restart. ``prediction_id`` follows from the key.
    """
    numbered = rows.withColumn("prediction_id", F.xxhash64(*LOG_KEYS, "model_name").bitwiseAND(F.lit((1 << 63) - 1)))
    fresh = saved(store.new_rows("prediction_log", dedup_predictions(numbered), LOG_KEYS))
    if not fresh.isEmpty():
        low = fresh.where(F.col("predicted_soh") < warning).withColumn("band", alert_band("predicted_soh", warning, critical))
        store.change({"prediction_log": fresh, "alerts": low})


def bounded(p: F.Column, width: F.Column) -> list[F.Column]:
    """Interval of ``width`` to either side of a prediction, within the possible range."""
    return [F.greatest(F.lit(LEAST_SOH), p - width).alias("confidence_lower"), F.least(F.lit(MOST_SOH), p + width).alias("confidence_upper")]


def nightly_fleet_run(spark: SparkSession, data_dir: str, store: str | None = None, model_name: str = "XGBoost", level: float = 0.9,
                      horizon: int = 30, warning: float = WARNING, critical: float = CRITICAL) -> DataFrame:
    """Take in new readings, score every vehicle's last reading with the registered model, log, alert and report.

    The model is that of the newest run in the registry; without one there are no
    rows. Predictions carry the arrival time of the newest reading, so a second run
    over the same readings logs nothing twice. The maintenance report is written as
    CSV below ``reports`` in the store.
    """
    kept = open_store(spark, data_dir, store)
    load(kept, data_dir, ("telemetry", "model_results"))
    readings = kept.read("telemetry")
    row = R.latest_run(kept.read("model_results")).where(F.col("model_name") == model_name).first()
    model = row and registered_pipeline(kept, row.model_name, row.model_path, readings)
    if not model:
        return spark.createDataFrame([], "vehicle_id string, reading_id long, model_name string, actual_soh double, predicted_soh double, "
                                         "confidence_lower double, confidence_upper double, forecast_soh double, alert_band string")
    last = latest_reading(readings)
    scored = model.transform(M.prepared(M.model_frame(last)))
    p, z = F.col("prediction"), NormalDist().inv_cdf(0.5 + level / 2)
    predicted = saved(scored.select("vehicle_id", "reading_id", F.lit(model_name).alias("model_name"), F.col("soh").alias("actual_soh"),
                                    round_half_up(p, 2).alias("predicted_soh"), *bounded(p, F.lit(z * row.mae))))
    newest = readings.agg(F.max("created_at").alias("prediction_timestamp"))
    log_predictions(kept, predicted.join(last.select("reading_id", F.col("timestamp").alias("reading_timestamp")), "reading_id")
                    .crossJoin(F.broadcast(newest)).withColumn("run_id", F.lit(row.run_id)), warning, critical)
    report = fleet.maintenance_recommendations(latest_snapshot(readings), warning, critical)
    write_csv(spark, report.orderBy(F.col("soh").asc_nulls_last(), "vehicle_id"), "nightly_fleet_run",
              job_dir_below(kept.root, "reports"))
    forecast = F.greatest(F.lit(LEAST_SOH), F.col("predicted_soh") - LOSS_PER_DAY * horizon)
    return predicted.select("*", round_half_up(forecast, 2).alias("forecast_soh"), alert_band("predicted_soh", warning, critical).alias("alert_band"))


# ---- reference SQL (DuckDB) for the query checks ------------------------------------------

STORE_BUILD_SQL = CLEAN_CTE_SQL + """
, log AS (SELECT DISTINCT ON (vehicle_id, prediction_timestamp) * FROM prediction_log ORDER BY vehicle_id, prediction_timestamp, prediction_id),
profiled AS (SELECT DISTINCT vehicle_id FROM vehicle_profiles),
seen AS (SELECT DISTINCT vehicle_id FROM clean),
counts AS (
  SELECT 'telemetry' AS table_name, (SELECT count(*) FROM telemetry) AS received, (SELECT count(*) FROM clean) AS stored,
    (SELECT count(DISTINCT reading_id) FROM telemetry WHERE reading_id NOT IN (SELECT reading_id FROM clean)) AS rejected,
    (SELECT count(*) FROM clean ANTI JOIN profiled USING (vehicle_id)) AS unknown_vehicle, NULL AS unknown_model
  UNION ALL SELECT 'vehicle_profiles', (SELECT count(*) FROM vehicle_profiles), (SELECT count(*) FROM profiled), 0,
    (SELECT count(*) FROM profiled ANTI JOIN seen USING (vehicle_id)), NULL
  UNION ALL SELECT 'model_results', (SELECT count(*) FROM model_results), (SELECT count(*) FROM model_results), 0, NULL, NULL
  UNION ALL SELECT 'prediction_log', (SELECT count(*) FROM prediction_log), (SELECT count(*) FROM log), 0,
    (SELECT count(*) FROM log ANTI JOIN seen USING (vehicle_id)), (SELECT count(*) FROM log ANTI JOIN model_results USING (run_id, model_name)))
SELECT *, received - stored - rejected AS merged FROM counts
"""
