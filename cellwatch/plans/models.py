"""Registry, prediction-log evaluation and forecast jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.functions.columns import norm_type
from cellwatch.operators import evaluation as E
from cellwatch.operators import forecast as FC
from cellwatch.operators import registry as R
from cellwatch.operators.snapshot import event_order
from cellwatch.sources.sinks import write_csv
from cellwatch.sources.tables import load_unique_predictions, read_table


def _registry(spark, data_dir):
    return read_table(spark, data_dir, "model_results")


def scored_predictions(spark, data_dir):
    """Unique predictions with a measured soh.

    The null test runs before the deduplication (copies are identical), so it is
    pushed into the Parquet scan.
    """
    from cellwatch.sources.tables import nulls_for_nan
    log = read_table(spark, data_dir, "prediction_log").drop("input_features").filter(F.col("actual_soh").isNotNull())
    return E.scored(nulls_for_nan(log).dropDuplicates(["prediction_id"]))


def active_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.active_models(_registry(spark, data_dir))


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.leaderboard(_registry(spark, data_dir))


def best_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.best_models(_registry(spark, data_dir))


def overfitting_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.overfitting(_registry(spark, data_dir))


def normalised_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.normalised_scores(_registry(spark, data_dir))


def model_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.recommendation(_registry(spark, data_dir))


def top_features(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return R.top_features(_registry(spark, data_dir), n)


def common_top_features(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return R.common_features(_registry(spark, data_dir), n)


def importance_rank(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return R.importance_rank(_registry(spark, data_dir), n)


def importance_matrix(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return R.importance_matrix(_registry(spark, data_dir), n)


def importance_by_category(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return R.importance_by_category(_registry(spark, data_dir), n)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.regression_metrics(scored_predictions(spark, data_dir))


def vehicle_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per vehicle: its latest non-null type, trimmed and lower-cased."""
    t = read_table(spark, data_dir, "telemetry").select("vehicle_id", "vehicle_type", "timestamp", "reading_id")
    latest = F.max_by("vehicle_type", F.when(F.col("vehicle_type").isNotNull(), event_order()))
    return t.groupBy("vehicle_id").agg(norm_type(latest).alias("vehicle_type"))


def metrics_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.metrics_by_type(scored_predictions(spark, data_dir), vehicle_types(spark, data_dir))


def accuracy_by_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.accuracy_pivot(metrics_by_type(spark, data_dir))


def residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.residual_summary(scored_predictions(spark, data_dir))


def qq_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.qq_table(scored_predictions(spark, data_dir))


def error_by_health_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.error_by_band(scored_predictions(spark, data_dir))


def logged_error_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.error_per_vehicle(scored_predictions(spark, data_dir))


def logged_error_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.error_per_model(scored_predictions(spark, data_dir))


def recent_predictions(spark: SparkSession, data_dir: str, vehicle_id: str | None = None,
                       model_name: str | None = None, limit: int = 100) -> DataFrame:
    return E.recent(load_unique_predictions(spark, data_dir), vehicle_id, model_name, limit)


def model_comparison_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Logged and registered scores side by side, with the recommendation; written as CSV."""
    logged = E.regression_metrics(scored_predictions(spark, data_dir)).select(
        F.col("model").alias("model_name"), F.col("n").alias("logged_n"), F.col("mae").alias("logged_mae"),
        F.col("rmse").alias("logged_rmse"), F.col("r2").alias("logged_r2"),
        F.col("accuracy").alias("logged_accuracy"))
    reg = _registry(spark, data_dir)
    registered = R.latest_run(reg).select("model_name", F.col("test_r2").alias("registered_test_r2"),
                                          F.col("mae").alias("registered_mae"),
                                          F.col("accuracy_percentage").alias("registered_accuracy"))
    rec = R.recommendation(reg).select("model_name", "overall", "recommended")
    report = logged.join(registered.join(rec, "model_name", "left"), "model_name", "full_outer")
    write_csv(spark, report.orderBy("model_name"), "model_comparison_report", out_dir)
    return report


def _asof(spark, data_dir):
    return FC.latest_prediction_asof(read_table(spark, data_dir, "score_requests"),
                                     load_unique_predictions(spark, data_dir))


def degradation_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.linear_forecast(_asof(spark, data_dir))


def banded_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.banded_forecast(_asof(spark, data_dir))


def forecast_outlook(spark: SparkSession, data_dir: str, warning: float = 85.0, critical: float = 80.0) -> DataFrame:
    return FC.outlook(_asof(spark, data_dir), warning, critical)


__all__ = [n for n in dir() if not n.startswith("_")]


# ---- reference SQL (DuckDB) for the query checks ------------------------------------------
_SCORED_SQL = """
WITH p AS (SELECT DISTINCT ON (prediction_id) * FROM prediction_log),
 s AS (SELECT prediction_id, vehicle_id, model_name AS model, actual_soh, predicted_soh,
         actual_soh - predicted_soh AS e FROM p WHERE actual_soh IS NOT NULL)
"""

REGRESSION_METRICS_SQL = _SCORED_SQL + """
SELECT model, count(*) AS n, avg(abs(e)) AS mae, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse,
  CASE WHEN var_pop(actual_soh) > 0 THEN 1 - sum(e * e) / (var_pop(actual_soh) * count(*))
       WHEN sum(e * e) = 0 THEN 1.0 ELSE 0.0 END AS r2,
  100 * avg(CASE WHEN actual_soh <> 0 THEN abs(e / actual_soh) END) AS mape,
  greatest(0.0, 100 - avg(abs(e))) AS accuracy
FROM s GROUP BY model
"""

RESIDUAL_SUMMARY_SQL = _SCORED_SQL + """
SELECT model, count(*) AS n, avg(e) AS mean_residual, stddev_samp(e) AS std_residual, max(abs(e)) AS max_abs_residual,
  100.0 * count(*) FILTER (WHERE abs(e) <= 2) / count(*) AS within_2_pct
FROM s GROUP BY model
"""

LOGGED_ERROR_PER_VEHICLE_SQL = _SCORED_SQL + """
SELECT vehicle_id, avg(abs(e)) AS mean_error, max(abs(e)) AS max_error, count(*) AS predictions FROM s GROUP BY vehicle_id
"""

_LATEST_RUN_SQL = """
WITH top AS (SELECT max(run_id) AS r FROM model_results),
 m AS (SELECT DISTINCT ON (model_name) * FROM model_results WHERE run_id = (SELECT r FROM top)
       ORDER BY model_name, result_id)
"""

LEADERBOARD_SQL = _LATEST_RUN_SQL + """
SELECT model_name, test_r2, mae, rmse, accuracy_percentage AS accuracy, accuracy_percentage > 95 AS meets_target,
  CAST(row_number() OVER (ORDER BY accuracy_percentage DESC, model_name) AS INTEGER) AS rank_accuracy,
  CAST(row_number() OVER (ORDER BY test_r2 DESC, model_name) AS INTEGER) AS rank_r2,
  CAST(row_number() OVER (ORDER BY mae ASC, model_name) AS INTEGER) AS rank_mae,
  CAST(row_number() OVER (ORDER BY rmse ASC, model_name) AS INTEGER) AS rank_rmse
FROM m
"""

TOP_FEATURES_SQL = _LATEST_RUN_SQL + """
, f AS (SELECT model_name, unnest(map_keys(feature_importance)) AS feature,
          unnest(map_values(feature_importance)) AS importance FROM m),
 r AS (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY importance DESC, feature) AS position FROM f)
SELECT model_name, CAST(position AS INTEGER) AS position, feature, importance FROM r WHERE position <= 10
"""

DEGRADATION_FORECAST_SQL = """
WITH p AS (SELECT DISTINCT ON (prediction_id) * FROM prediction_log),
 q AS (SELECT request_id, vehicle_id, coalesce(model_name, 'XGBoost') AS model, requested_at,
         coalesce(days_ahead, 30) AS horizon FROM score_requests),
 a AS (SELECT q.request_id, q.vehicle_id, q.horizon,
         arg_max(p.predicted_soh, struct_pack(t := p.prediction_timestamp, i := p.prediction_id)) AS p
       FROM q JOIN p ON p.vehicle_id = q.vehicle_id AND p.model_name = q.model
                    AND p.prediction_timestamp <= q.requested_at
       GROUP BY ALL)
SELECT request_id, vehicle_id, CAST(d AS INTEGER) AS days_ahead, round(greatest(70, p - 0.01 * d), 2) AS predicted_soh
FROM a, range(1, a.horizon + 1) t(d)
"""

_BANDED_SQL = DEGRADATION_FORECAST_SQL.split("SELECT request_id, vehicle_id, CAST(d AS INTEGER)")[0].replace(
    "SELECT q.request_id, q.vehicle_id, q.horizon,", "SELECT q.request_id, q.vehicle_id, q.horizon, q.requested_at,")

BANDED_FORECAST_SQL = _BANDED_SQL + """
, d AS (SELECT request_id, CAST(day AS INTEGER) AS day, CAST(requested_at AS DATE) + CAST(day AS INTEGER) AS date,
          greatest(70, p - 0.01 * day) AS soh FROM a, range(0, a.horizon + 1) t(day))
SELECT request_id, day, date, soh, greatest(70, soh - 2) AS lower, least(100, soh + 2) AS upper FROM d
"""

FORECAST_OUTLOOK_SQL = _BANDED_SQL + """
, o AS (SELECT request_id, horizon, greatest(70, p) AS start_soh, greatest(70, p - 0.01 * horizon) AS end_soh FROM a),
 l AS (SELECT *, start_soh - end_soh AS total_loss,
         CASE WHEN horizon = 0 THEN 0.0 ELSE (start_soh - end_soh) / horizon END AS daily_loss FROM o)
SELECT request_id, start_soh, end_soh, total_loss, daily_loss,
  CASE WHEN daily_loss > 0 THEN greatest(0, (start_soh - 85) / daily_loss) END AS days_to_warning,
  NOT (daily_loss > 0) AS unbounded,
  CASE WHEN end_soh < 80 THEN 'Critical' WHEN end_soh < 85 THEN 'Warning' ELSE 'Healthy' END AS advice
FROM l
"""

BEST_MODELS_SQL = _LATEST_RUN_SQL + """
SELECT arg_min(model_name, struct_pack(a := -accuracy_percentage, n := model_name)) AS best_by_accuracy,
  arg_min(model_name, struct_pack(a := -test_r2, n := model_name)) AS best_by_r2,
  arg_min(model_name, struct_pack(a := mae, n := model_name)) AS best_by_mae,
  CAST(count(*) FILTER (WHERE accuracy_percentage > 95) AS BIGINT) AS models_above_target,
  avg(accuracy_percentage) AS mean_accuracy
FROM m
"""

OVERFITTING_CHECK_SQL = _LATEST_RUN_SQL + """
SELECT model_name, train_r2, test_r2, train_r2 - test_r2 AS gap, train_r2 - test_r2 > 0.1 AS overfitting FROM m
"""

NORMALISED_SCORES_SQL = _LATEST_RUN_SQL + """
SELECT model_name, accuracy_percentage AS accuracy_score, 100 * test_r2 AS r2_score,
  100 - 100 * mae / nullif(max(mae) OVER (), 0) AS mae_score, 100 - 100 * rmse / nullif(max(rmse) OVER (), 0) AS rmse_score
FROM m
"""

MODEL_RECOMMENDATION_SQL = _LATEST_RUN_SQL + """
, s AS (SELECT model_name,
          0.4 * least(100, accuracy_percentage) + 0.3 * 100 * test_r2 + 0.3 * greatest(0, 100 - 10 * mae) AS performance,
          CASE model_name WHEN 'Random Forest' THEN 85.0 WHEN 'XGBoost' THEN 90.0 WHEN 'LSTM' THEN 70.0 ELSE 75.0 END
            AS practical FROM m),
 o AS (SELECT *, 0.7 * performance + 0.3 * practical AS overall FROM s)
SELECT *, CAST(row_number() OVER (ORDER BY overall DESC, model_name) AS INTEGER) AS rank,
  row_number() OVER (ORDER BY overall DESC, model_name) = 1 AS recommended
FROM o
"""

_TOP_SQL = _LATEST_RUN_SQL + """
, f AS (SELECT model_name, unnest(map_keys(feature_importance)) AS feature,
          unnest(map_values(feature_importance)) AS importance FROM m),
 r AS (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY importance DESC, feature) AS position FROM f),
 tops AS (SELECT * FROM r WHERE position <= 10),
 mi AS (SELECT count(*) AS k FROM m WHERE cardinality(feature_importance) > 0),
 common AS (SELECT feature, avg(importance) AS mean_importance FROM tops GROUP BY feature
            HAVING count(DISTINCT model_name) = (SELECT k FROM mi))
"""

COMMON_TOP_FEATURES_SQL = _TOP_SQL + "SELECT * FROM common"

IMPORTANCE_RANK_SQL = _TOP_SQL + """
, ranked AS (SELECT model_name, feature, importance,
               CAST(rank() OVER (PARTITION BY model_name ORDER BY importance DESC) AS INTEGER) AS rank FROM tops)
SELECT * FROM ranked WHERE feature IN (SELECT feature FROM common)
"""

IMPORTANCE_BY_CATEGORY_SQL = _TOP_SQL + """
, c AS (SELECT model_name, importance, unnest(list_filter([
          CASE WHEN contains(feature, 'rolling') THEN 'Rolling' END,
          CASE WHEN contains(feature, 'lag') THEN 'Lag' END,
          CASE WHEN contains(feature, '_interaction') OR contains(feature, '_ratio') THEN 'Interaction' END,
          CASE WHEN contains(feature, 'normalized') OR contains(feature, 'zscore') OR contains(feature, 'rate_of_change')
                 OR contains(feature, 'cumulative') THEN 'Derived' END,
          CASE WHEN NOT (contains(feature, 'rolling') OR contains(feature, 'lag') OR contains(feature, '_interaction')
                 OR contains(feature, 'normalized') OR contains(feature, 'zscore') OR contains(feature, 'rate_of_change'))
               THEN 'Original' END], lambda x: x IS NOT NULL)) AS category FROM tops)
SELECT model_name, category, count(*) AS features, sum(importance) AS importance FROM c GROUP BY ALL
"""

METRICS_BY_TYPE_SQL = _SCORED_SQL + """
, vt AS (SELECT vehicle_id, lower(trim(arg_max(vehicle_type, struct_pack(t := "timestamp", r := reading_id))
           FILTER (WHERE vehicle_type IS NOT NULL), chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))
           AS vehicle_type FROM telemetry GROUP BY vehicle_id),
 j AS (SELECT s.*, vt.vehicle_type FROM s LEFT JOIN vt USING (vehicle_id))
SELECT vehicle_type, model, count(*) AS n, avg(abs(e)) AS mae, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse,
  CASE WHEN var_pop(actual_soh) > 0 THEN 1 - sum(e * e) / (var_pop(actual_soh) * count(*))
       WHEN sum(e * e) = 0 THEN 1.0 ELSE 0.0 END AS r2,
  100 * avg(CASE WHEN actual_soh <> 0 THEN abs(e / actual_soh) END) AS mape,
  greatest(0.0, 100 - avg(abs(e))) AS accuracy
FROM j GROUP BY vehicle_type, model
"""

LOGGED_ERROR_PER_MODEL_SQL = _SCORED_SQL + """
SELECT model AS model_name, CAST(round(CAST(avg(abs(e)) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS mean_error,
  CAST(round(CAST(stddev_samp(abs(e)) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS std_error, count(*) AS predictions,
  100 - CAST(round(CAST(avg(abs(e)) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS accuracy
FROM s GROUP BY model
"""

ERROR_BY_HEALTH_BAND_SQL = _SCORED_SQL + """
, b AS (SELECT model, min(actual_soh) AS lo, max(actual_soh) AS hi FROM s GROUP BY model),
 x AS (SELECT s.model, abs(e) AS err, CASE WHEN lo = hi THEN 3
         WHEN actual_soh <= lo + (hi - lo) / 5 * 1 THEN 1 WHEN actual_soh <= lo + (hi - lo) / 5 * 2 THEN 2
         WHEN actual_soh <= lo + (hi - lo) / 5 * 3 THEN 3 WHEN actual_soh <= lo + (hi - lo) / 5 * 4 THEN 4 ELSE 5 END AS k
       FROM s JOIN b USING (model))
SELECT model, CASE k WHEN 1 THEN 'Very Low' WHEN 2 THEN 'Low' WHEN 3 THEN 'Medium' WHEN 4 THEN 'High'
                     ELSE 'Very High' END AS band,
  count(*) AS n, avg(err) AS mean_error, min(err) AS min_error, quantile_cont(err, 0.25) AS q1,
  quantile_cont(err, 0.5) AS median, quantile_cont(err, 0.75) AS q3, max(err) AS max_error
FROM x GROUP BY model, k
"""

RECENT_PREDICTIONS_SQL = """
WITH p AS (SELECT DISTINCT ON (prediction_id) * FROM prediction_log)
SELECT CAST(row_number() OVER (ORDER BY prediction_timestamp DESC, prediction_id DESC) AS INTEGER) AS position,
  vehicle_id, model_name, predicted_soh, actual_soh, confidence_lower, confidence_upper, prediction_timestamp
FROM p ORDER BY prediction_timestamp DESC, prediction_id DESC LIMIT 100
"""

ACCURACY_BY_TYPE_PIVOT_SQL = METRICS_BY_TYPE_SQL.replace(
    "FROM j GROUP BY vehicle_type, model\n", "FROM j GROUP BY vehicle_type, model\n").replace(
    "SELECT vehicle_type, model, count(*) AS n,", ", bt AS (SELECT vehicle_type, model, count(*) AS n,").rstrip() + """)
SELECT vehicle_type, max(accuracy) FILTER (WHERE model = 'Random Forest') AS random_forest,
  max(accuracy) FILTER (WHERE model = 'XGBoost') AS xgboost, max(accuracy) FILTER (WHERE model = 'LSTM') AS lstm
FROM bt GROUP BY vehicle_type
"""

ACTIVE_MODELS_SQL = _LATEST_RUN_SQL + """
SELECT run_id, model_name, model_type, accuracy_percentage, test_r2, train_r2, mae, rmse,
  unnest(CASE WHEN cardinality(feature_importance) > 0 THEN map_keys(feature_importance) ELSE [NULL] END) AS feature,
  unnest(CASE WHEN cardinality(feature_importance) > 0 THEN map_values(feature_importance) ELSE [NULL] END) AS importance
FROM m
"""
