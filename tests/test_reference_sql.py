"""Each query against its reference SQL (DuckDB) over the stored test tables."""

import math
import os

import duckdb
import pytest

from cellwatch.plans import anomalies, fleet, history, models, monitoring, planning, profile, quality

TABLES = ["telemetry", "vehicle_profiles", "vehicle_regions", "model_results", "prediction_log", "score_requests"]

CASES = [
    (monitoring.model_drift_report, monitoring.MODEL_DRIFT_REPORT_SQL),
    (monitoring.forecast_backtest, monitoring.FORECAST_BACKTEST_SQL),
    (monitoring.interval_calibration, monitoring.INTERVAL_CALIBRATION_SQL),
    (planning.health_by_usage_cohort, planning.HEALTH_BY_USAGE_COHORT_SQL),
    (planning.replacement_plan, planning.REPLACEMENT_PLAN_SQL),
    (fleet.latest_snapshot_job, fleet.LATEST_SNAPSHOT_SQL),
    (fleet.fleet_health_by_type, fleet.FLEET_HEALTH_BY_TYPE_SQL),
    (fleet.capacity_by_type, fleet.CAPACITY_BY_TYPE_SQL),
    (fleet.best_worst_vehicle, fleet.BEST_WORST_VEHICLE_SQL),
    (fleet.maintenance_alerts, fleet.MAINTENANCE_ALERTS_SQL),
    (fleet.vehicle_summary_worst_first, fleet.VEHICLE_SUMMARY_WORST_FIRST_SQL),
    (fleet.power_per_capacity, fleet.POWER_PER_CAPACITY_SQL),
    (anomalies.soh_drop_events, anomalies.SOH_DROP_EVENTS_SQL),
    (anomalies.temperature_extremes, anomalies.TEMPERATURE_EXTREMES_SQL),
    (anomalies.voltage_anomalies, anomalies.VOLTAGE_ANOMALIES_SQL),
    (anomalies.power_inconsistencies, anomalies.POWER_INCONSISTENCIES_SQL),
    (profile.dataset_summary, profile.DATASET_SUMMARY_SQL),
    (profile.readings_per_type, profile.READINGS_PER_TYPE_SQL),
    (profile.mean_soh_by_type, profile.MEAN_SOH_BY_TYPE_SQL),
    (profile.daily_health_by_type, profile.DAILY_HEALTH_BY_TYPE_SQL),
    (profile.histogram_bins, profile.HISTOGRAM_BINS_SQL),
    (profile.time_features, profile.TIME_FEATURES_SQL),
    (profile.stress_flags, profile.STRESS_FLAGS_SQL),
    (profile.interaction_features, profile.INTERACTION_FEATURES_SQL),
    (profile.zscore_in_type, profile.ZSCORE_IN_TYPE_SQL),
    (quality.duplicate_count, quality.DUPLICATE_COUNT_SQL),
    (quality.time_gap_count, quality.TIME_GAP_COUNT_SQL),
    (quality.clamp_soh, quality.CLAMP_SOH_SQL),
    (models.regression_metrics, models.REGRESSION_METRICS_SQL),
    (models.residual_summary, models.RESIDUAL_SUMMARY_SQL),
    (models.logged_error_per_vehicle, models.LOGGED_ERROR_PER_VEHICLE_SQL),
    (models.leaderboard, models.LEADERBOARD_SQL),
    (models.top_features, models.TOP_FEATURES_SQL),
    (models.degradation_forecast, models.DEGRADATION_FORECAST_SQL),
    (history.cumulative_change, history.CUMULATIVE_CHANGE_SQL),
    (history.rate_of_change, history.RATE_OF_CHANGE_SQL),
    (history.history_head_tail, history.HISTORY_HEAD_TAIL_SQL),
    (history.degradation_vs_expected, history.DEGRADATION_VS_EXPECTED_SQL),
    (fleet.latest_reading_job, fleet.LATEST_READING_SQL),
    (anomalies.anomaly_severity_counts, anomalies.ANOMALY_SEVERITY_COUNTS_SQL),
    (quality.missing_value_profile, quality.MISSING_VALUE_PROFILE_SQL),
    (quality.deduplicate_readings, quality.DEDUPLICATE_READINGS_SQL),
    (profile.correlation_matrix, profile.CORRELATION_MATRIX_SQL),
    (profile.trend_lines, profile.TREND_LINES_SQL),
    (profile.grouped_distribution, profile.GROUPED_DISTRIBUTION_SQL),
    (history.fleet_mean_resample, history.FLEET_MEAN_RESAMPLE_SQL),
    (models.accuracy_by_type_pivot, models.ACCURACY_BY_TYPE_PIVOT_SQL),
    (models.active_models, models.ACTIVE_MODELS_SQL),
    (quality.median_impute, quality.MEDIAN_IMPUTE_SQL),
    (quality.iqr_outlier_profile, quality.IQR_OUTLIER_PROFILE_SQL),
    (quality.winsorise_readings, quality.WINSORISE_READINGS_SQL),
    (quality.mode_impute, quality.MODE_IMPUTE_SQL),
    (profile.describe_columns, profile.DESCRIBE_COLUMNS_SQL),
    (profile.equal_width_bands, profile.EQUAL_WIDTH_BANDS_SQL),
    (profile.health_status_bands, profile.HEALTH_STATUS_BANDS_SQL),
    (profile.type_encoding, profile.TYPE_ENCODING_SQL),
    (profile.capacity_ratios, profile.CAPACITY_RATIOS_SQL),
    (profile.percentile_rank_in_type, profile.PERCENTILE_RANK_IN_TYPE_SQL),
    (profile.vehicle_list, profile.VEHICLE_LIST_SQL),
    (profile.sensor_long_format, profile.SENSOR_LONG_FORMAT_SQL),
    (profile.last_hour_means, profile.LAST_HOUR_MEANS_SQL),
    (fleet.fleet_kpis, fleet.FLEET_KPIS_SQL),
    (fleet.performance_by_type, fleet.PERFORMANCE_BY_TYPE_SQL),
    (fleet.type_scorecard, fleet.TYPE_SCORECARD_SQL),
    (fleet.benchmark_gaps, fleet.BENCHMARK_GAPS_SQL),
    (fleet.health_by_type_and_age, fleet.HEALTH_BY_TYPE_AND_AGE_SQL),
    (fleet.regional_summary, fleet.REGIONAL_SUMMARY_SQL),
    (fleet.maintenance_workload, fleet.MAINTENANCE_WORKLOAD_SQL),
    (fleet.composite_health_score, fleet.COMPOSITE_HEALTH_SCORE_SQL),
    (fleet.maintenance_report, fleet.MAINTENANCE_REPORT_SQL),
    (history.holdout_split, history.HOLDOUT_SPLIT_SQL),
    (history.degradation_metrics, history.DEGRADATION_METRICS_SQL),
    (history.annual_degradation_rate, history.ANNUAL_DEGRADATION_RATE_SQL),
    (history.hourly_resample, history.HOURLY_RESAMPLE_SQL),
    (models.banded_forecast, models.BANDED_FORECAST_SQL),
    (models.forecast_outlook, models.FORECAST_OUTLOOK_SQL),
    (models.best_models, models.BEST_MODELS_SQL),
    (models.overfitting_check, models.OVERFITTING_CHECK_SQL),
    (models.normalised_scores, models.NORMALISED_SCORES_SQL),
    (models.model_recommendation, models.MODEL_RECOMMENDATION_SQL),
    (models.common_top_features, models.COMMON_TOP_FEATURES_SQL),
    (models.importance_rank, models.IMPORTANCE_RANK_SQL),
    (models.importance_by_category, models.IMPORTANCE_BY_CATEGORY_SQL),
    (models.metrics_by_type, models.METRICS_BY_TYPE_SQL),
    (models.logged_error_per_model, models.LOGGED_ERROR_PER_MODEL_SQL),
    (models.error_by_health_band, models.ERROR_BY_HEALTH_BAND_SQL),
    (models.recent_predictions, models.RECENT_PREDICTIONS_SQL),
]


def _norm(v):
    return None if isinstance(v, float) and math.isnan(v) else v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) for x in row)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-9 * max(1.0, abs(b))
    return a == b


def _dirs(root):
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(os.path.dirname(os.path.normpath(root)), "odd")
    if os.path.isdir(os.path.join(root, "odd")):
        odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, data_root, job, sql):
    for data_dir in _dirs(data_root):
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
        got_df = job(spark, data_dir)
        cols = got_df.columns
        got = sorted((tuple(_norm(x) for x in r) for r in got_df.collect()), key=_key)
        rel = con.sql(sql)
        idx = [rel.columns.index(c) for c in cols]
        exp = sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)
        assert len(got) == len(exp), data_dir
        for a, b in zip(got, exp):
            assert all(_same(x, y) for x, y in zip(a, b)), (data_dir, a, b)
