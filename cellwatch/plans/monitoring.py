"""How deployed models hold up: monthly drift, past forecasts against later readings, and the exported history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwatch.functions.columns import round_half_up
from cellwatch.operators.forecast import DAILY_LOSS, FLOOR
from cellwatch.operators.ingest import valid_rows
from cellwatch.operators.ordering import value_ranks
from cellwatch.plans.fleet_store import dedup_predictions
from cellwatch.session import job_dir
from cellwatch.sources.sinks import write_csv
from cellwatch.sources.store import LOG_COLUMNS
from cellwatch.sources.tables import CLEAN_CTE_SQL, load_unique_predictions, nulls_for_nan, read_table

HORIZONS = (7, 14, 30, 60, 90)
BAND = 2.0


def with_actual(predictions: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Predictions with ``actual``, the logged soh or else the one that their reading measured, and the first day of their ``month``.

    Copies of a reading are equal, so telemetry needs no deduplication.
    """
    measured = (telemetry.where("soh is not null").groupBy("vehicle_id", F.col("timestamp").alias("reading_timestamp"))
                .agg(F.min_by("soh", "reading_id").alias("measured")))
    return predictions.join(measured, ["vehicle_id", "reading_timestamp"], "left").withColumns(
        {"actual": F.coalesce("actual_soh", "measured"), "month": F.trunc(F.to_date("prediction_timestamp"), "month")})


def drift(predictions: DataFrame, telemetry: DataFrame, registry: DataFrame) -> DataFrame:
    """Accuracy per model, run and month against the error registered for that run."""
    actual, error = F.col("actual"), F.col("predicted_soh") - F.col("actual")
    inside = (F.col("confidence_lower") <= actual) & (actual <= F.col("confidence_upper"))
    both_bounds = F.col("confidence_lower").isNotNull() & F.col("confidence_upper").isNotNull() & actual.isNotNull()
    monthly = (with_actual(predictions, telemetry).groupBy("model_name", "run_id", "month")
               .agg(F.count("*").alias("predictions"), F.count("actual").alias("scored"), F.avg(F.abs(error)).alias("mae"),
                    F.avg(error).alias("bias"), (100 * F.avg(F.when(both_bounds, inside.cast("double")))).alias("coverage")))
    registered = registry.groupBy("model_name", "run_id").agg(F.min_by("mae", "result_id").alias("registered_mae"))
    return monthly.join(registered, ["model_name", "run_id"], "left").withColumn("drifted", F.col("mae") > F.col("registered_mae"))


def model_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's monthly accuracy on logged predictions beside its registered error, to decide when to retrain."""
    telemetry = nulls_for_nan(read_table(spark, data_dir, "telemetry").select("reading_id", "vehicle_id", "timestamp", "soh"))
    return drift(load_unique_predictions(spark, data_dir), telemetry, read_table(spark, data_dir, "model_results"))


def calibration(scored: DataFrame, level: float = 95.0) -> DataFrame:
    """Per model and month, the interval half-width that earlier errors call for, and how it and the logged intervals did.

    ``scored`` holds predictions with ``actual`` and ``month``. The half-width is the
    smallest earlier error that at least ``level`` percent of the earlier ones don't
    exceed. Errors are counted by value and month, so no prediction is repeated.
    """
    keys = ["model_name", "month"]
    scored = scored.where("actual is not null").withColumn("error", F.round(F.abs(F.col("predicted_soh") - F.col("actual")), 4))
    span = F.sequence(F.min("month"), F.add_months(F.max("month"), 1), F.expr("INTERVAL 1 MONTH"))
    months = scored.groupBy("model_name").agg(span.alias("months")).select("model_name", F.explode("months").alias("month"))
    counts = scored.groupBy("model_name", F.col("month").alias("seen"), "error").agg(F.count("*").alias("times"))
    ranks = value_ranks(counts.join(months, "model_name").where("seen < month"), keys, "error", "times")
    sizes = ranks.groupBy(*keys).agg(F.sum("equal").alias("size"))
    enough = (F.col("below") + F.col("equal")) * 100 >= F.lit(level) * F.col("size")
    widths = ranks.join(sizes, keys).groupBy(*keys).agg(F.min(F.when(enough, F.col("error"))).alias("half_width"))
    low, high, actual = F.col("confidence_lower"), F.col("confidence_upper"), F.col("actual")
    stated = F.when(low.isNotNull() & high.isNotNull(), ((low <= actual) & (actual <= high)).cast("double"))
    own = scored.join(widths, keys, "left").groupBy(*keys).agg(
        F.count("*").alias("scored"), (100 * F.avg((F.col("error") <= F.col("half_width")).cast("double"))).alias("coverage"),
        (100 * F.avg(stated)).alias("stated_coverage"), F.avg(high - low).alias("stated_width"))
    return months.join(widths, keys, "left").join(own, keys, "left").select(
        *keys, F.coalesce("scored", F.lit(0)).alias("scored"), "half_width", "coverage", "stated_coverage", "stated_width")


def interval_calibration(spark: SparkSession, data_dir: str, level: float = 95.0) -> DataFrame:
    """How wide each model's intervals must be to keep ``level`` percent, month by month, against what was logged."""
    telemetry = nulls_for_nan(read_table(spark, data_dir, "telemetry").select("reading_id", "vehicle_id", "timestamp", "soh"))
    return calibration(with_actual(load_unique_predictions(spark, data_dir), telemetry), level)


def backtest(predictions: DataFrame, readings: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Error per model and horizon of the linear forecast, measured by the first reading of the day it was made for.

    Forecast times and readings are ordered per vehicle and calendar day, and the next
    reading is carried back to each forecast, so none is paired with many readings. The
    first reading of the following day stands in each day too. Copies of a reading are equal and change nothing.
    """
    asked = predictions.select("*", F.explode(F.array(*[F.lit(h) for h in horizons])).alias("horizon_days")).select(
        "vehicle_id", "model_name", "predicted_soh", "horizon_days",
        F.timestamp_add("DAY", F.col("horizon_days"), F.col("prediction_timestamp")).alias("timestamp")).withColumn("day", F.to_date("timestamp"))
    measured = readings.where("soh is not null").select("vehicle_id", F.to_date("timestamp").alias("day"), "timestamp", "reading_id", "soh")
    firsts = measured.groupBy("vehicle_id", "day").agg(F.min(F.struct("timestamp", "reading_id", "soh")).alias("first")).select(
        "vehicle_id", F.date_sub("day", 1).alias("day"), "first.*")
    known = measured.unionByName(firsts).withColumn("next", F.struct(F.col("timestamp").alias("at"), "soh")).drop("soh")
    # From the latest time back; forecasts have no reading_id and so come after the readings of the same instant.
    back = Window.partitionBy("vehicle_id", "day").orderBy(F.desc("timestamp"), F.desc_nulls_last("reading_id")).rowsBetween(Window.unboundedPreceding, 0)
    found = asked.unionByName(known, allowMissingColumns=True).withColumn("next_filled", F.last("next", ignorenulls=True).over(back)).where(
        "horizon_days is not null")
    in_time = F.col("next_filled.at") < F.timestamp_add("DAY", F.lit(1), F.col("timestamp"))
    scored = found.withColumn("measured", F.when(in_time, F.col("next_filled.soh")))
    forecast = F.greatest(F.lit(FLOOR), F.col("predicted_soh") - DAILY_LOSS * F.col("horizon_days"))
    error = F.col("error")
    return scored.withColumn("error", round_half_up(forecast - F.col("measured"), 4)).groupBy("model_name", "horizon_days").agg(
        F.count("*").alias("predictions"), F.count("measured").alias("scored"), F.avg(F.abs(error)).alias("mae"), F.avg(error).alias("bias"),
        (100 * F.avg((F.abs(error) <= BAND).cast("double"))).alias("within_band"),
        F.avg(F.abs(F.col("predicted_soh") - F.col("measured"))).alias("flat_mae"))


def forecast_backtest(spark: SparkSession, data_dir: str, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Past health forecasts against what the batteries later measured."""
    return backtest(load_unique_predictions(spark, data_dir), valid_rows(read_table(spark, data_dir, "telemetry")), horizons)


def prediction_history_export(spark: SparkSession, data_dir: str, vehicle_ids: Sequence[str] = (), model_names: Sequence[str] = (),
                              out_dir: str | None = None) -> DataFrame:
    """The prediction history with each prediction's error, also written as CSV; no names given means all."""
    log = nulls_for_nan(read_table(spark, data_dir, "prediction_log").select(*LOG_COLUMNS))
    if vehicle_ids:
        log = log.where(F.col("vehicle_id").isin(list(vehicle_ids)))
    history = dedup_predictions(log)
    if model_names:
        history = history.where(F.col("model_name").isin(list(model_names)))
    history = history.select(
        F.col("prediction_timestamp").alias("timestamp"), "vehicle_id", F.col("model_name").alias("model"), "predicted_soh", "confidence_lower",
        "confidence_upper", "actual_soh", F.abs(F.col("predicted_soh") - F.col("actual_soh")).alias("prediction_error"))
    write_csv(spark, history, "prediction_history_export", out_dir or job_dir(spark, "prediction_history_export"))
    return history


# ---- reference SQL (DuckDB) for the query checks ------------------------------------------

MODEL_DRIFT_REPORT_SQL = """
WITH p AS (SELECT DISTINCT ON (prediction_id) * FROM prediction_log),
t AS (SELECT vehicle_id, "timestamp" AS at, arg_min(soh, reading_id) AS soh FROM telemetry
      WHERE soh IS NOT NULL AND NOT isnan(soh) GROUP BY ALL),
s AS (SELECT p.*, coalesce(CASE WHEN isnan(actual_soh) THEN NULL ELSE actual_soh END, t.soh) AS actual,
        CASE WHEN isnan(confidence_lower) THEN NULL ELSE confidence_lower END AS lo,
        CASE WHEN isnan(confidence_upper) THEN NULL ELSE confidence_upper END AS hi
      FROM p LEFT JOIN t ON t.vehicle_id = p.vehicle_id AND t.at = p.reading_timestamp),
m AS (SELECT model_name, run_id, CAST(date_trunc('month', prediction_timestamp) AS DATE) AS month, count(*) AS predictions,
        count(actual) AS scored, avg(abs(predicted_soh - actual)) AS mae, avg(predicted_soh - actual) AS bias,
        100 * avg(CASE WHEN lo IS NULL OR hi IS NULL OR actual IS NULL THEN NULL WHEN actual BETWEEN lo AND hi THEN 1.0 ELSE 0.0 END) AS coverage
      FROM s GROUP BY ALL),
r AS (SELECT model_name, run_id, arg_min(mae, result_id) AS registered_mae FROM model_results GROUP BY ALL)
SELECT m.*, registered_mae, mae > registered_mae AS drifted FROM m LEFT JOIN r USING (model_name, run_id)
"""

INTERVAL_CALIBRATION_SQL = """
WITH p AS (SELECT DISTINCT ON (prediction_id) * FROM prediction_log),
t AS (SELECT vehicle_id, "timestamp" AS at, arg_min(soh, reading_id) AS soh FROM telemetry
      WHERE soh IS NOT NULL AND NOT isnan(soh) GROUP BY ALL),
s AS (SELECT model_name, CAST(date_trunc('month', prediction_timestamp) AS DATE) AS month,
        coalesce(CASE WHEN isnan(actual_soh) THEN NULL ELSE actual_soh END, t.soh) AS actual, predicted_soh,
        CASE WHEN isnan(confidence_lower) THEN NULL ELSE confidence_lower END AS lo,
        CASE WHEN isnan(confidence_upper) THEN NULL ELSE confidence_upper END AS hi
      FROM p LEFT JOIN t ON t.vehicle_id = p.vehicle_id AND t.at = p.reading_timestamp),
e AS (SELECT *, round(abs(predicted_soh - actual), 4) AS error FROM s WHERE actual IS NOT NULL),
m AS (SELECT model_name, CAST(unnest(generate_series(min(month), max(month) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS month
      FROM e GROUP BY model_name),
w AS (SELECT m.model_name, m.month, list_sort(list(e.error)) AS errors FROM m JOIN e ON e.model_name = m.model_name AND e.month < m.month GROUP BY ALL),
h AS (SELECT model_name, month, errors[CAST(ceil(len(errors) * 95 / 100) AS BIGINT)] AS half_width FROM w)
SELECT m.model_name, m.month, count(e.error) AS scored, any_value(half_width) AS half_width,
  100 * avg(CASE WHEN error <= half_width THEN 1.0 WHEN error > half_width THEN 0.0 END) AS coverage,
  100 * avg(CASE WHEN lo IS NULL OR hi IS NULL OR error IS NULL THEN NULL WHEN actual BETWEEN lo AND hi THEN 1.0 ELSE 0.0 END) AS stated_coverage,
  avg(hi - lo) AS stated_width
FROM m LEFT JOIN h USING (model_name, month) LEFT JOIN e USING (model_name, month) GROUP BY m.model_name, m.month
"""

FORECAST_BACKTEST_SQL = CLEAN_CTE_SQL + """
, p AS (SELECT DISTINCT ON (prediction_id) * FROM prediction_log),
q AS (SELECT prediction_id, vehicle_id, model_name, predicted_soh, h AS horizon_days, prediction_timestamp + to_days(h) AS due
      FROM p, unnest([7, 14, 30, 60, 90]) AS u(h)),
s AS (SELECT q.prediction_id, q.horizon_days, arg_min(c.soh, struct_pack(t := c."timestamp", r := c.reading_id)) AS measured
      FROM q JOIN clean c ON c.vehicle_id = q.vehicle_id AND c."timestamp" >= due AND c."timestamp" < due + INTERVAL 1 DAY
      WHERE c.soh IS NOT NULL GROUP BY ALL),
e AS (SELECT q.*, measured, round(greatest(70, predicted_soh - 0.01 * q.horizon_days) - measured, 4) AS error
      FROM q LEFT JOIN s USING (prediction_id, horizon_days))
SELECT model_name, CAST(horizon_days AS INTEGER) AS horizon_days, count(*) AS predictions, count(measured) AS scored, avg(abs(error)) AS mae,
  avg(error) AS bias, 100 * avg(CASE WHEN error IS NULL THEN NULL WHEN abs(error) <= 2 THEN 1.0 ELSE 0.0 END) AS within_band,
  avg(abs(predicted_soh - measured)) AS flat_mae
FROM e GROUP BY ALL
"""

PREDICTION_HISTORY_SQL = """
SELECT DISTINCT ON (vehicle_id, prediction_timestamp) prediction_timestamp AS "timestamp", vehicle_id, model_name AS model, predicted_soh,
  CASE WHEN isnan(confidence_lower) THEN NULL ELSE confidence_lower END AS confidence_lower,
  CASE WHEN isnan(confidence_upper) THEN NULL ELSE confidence_upper END AS confidence_upper,
  CASE WHEN isnan(actual_soh) THEN NULL ELSE actual_soh END AS actual_soh,
  CASE WHEN isnan(actual_soh) THEN NULL ELSE abs(predicted_soh - actual_soh) END AS prediction_error
FROM prediction_log ORDER BY vehicle_id, prediction_timestamp, prediction_id
"""
