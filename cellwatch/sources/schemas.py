"""Declared schemas of the stored tables.

Tables are always read with these schemas, never inferred, so a file with a
drifted type fails at read time instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

D = T.DoubleType()
I = T.IntegerType()
L = T.LongType()
S = T.StringType()
TS = T.TimestampNTZType()

# Measured columns of a reading, in stored order.
DOUBLE_MEASURES = ["soh", "voltage", "current", "power", "temperature", "humidity",
                   "internal_resistance"]
NUMERIC_COLUMNS = ["soh", "voltage", "current", "power", "temperature", "humidity",
                   "internal_resistance", "cycle_count", "depth_of_discharge",
                   "energy_consumed", "battery_capacity", "age_days"]

TELEMETRY = T.StructType([
    T.StructField("reading_id", L),
    T.StructField("timestamp", TS),
    T.StructField("vehicle_id", S),
    T.StructField("vehicle_type", S),
    T.StructField("soh", D),
    T.StructField("voltage", D),
    T.StructField("current", D),
    T.StructField("power", D),
    T.StructField("temperature", D),
    T.StructField("humidity", D),
    T.StructField("internal_resistance", D),
    T.StructField("cycle_count", I),
    T.StructField("depth_of_discharge", D),
    T.StructField("energy_consumed", D),
    T.StructField("battery_capacity", D),
    T.StructField("age_days", I),
    T.StructField("created_at", TS),
])
TELEMETRY_COLUMNS = [f.name for f in TELEMETRY.fields]
# The 15 columns that describe a reading (everything but the arrival bookkeeping).
READING_COLUMNS = [c for c in TELEMETRY_COLUMNS if c not in ("reading_id", "created_at")]
SNAPSHOT_VALUE_COLUMNS = [c for c in READING_COLUMNS if c not in ("vehicle_id", "timestamp")]

VEHICLE_PROFILES = T.StructType([
    T.StructField("profile_id", L),
    T.StructField("vehicle_id", S),
    T.StructField("vehicle_type", S),
    T.StructField("battery_capacity", D),
    T.StructField("degradation_rate", D),
    T.StructField("usage_pattern", S),
    T.StructField("temperature_sensitivity", D),
    T.StructField("manufacturing_date", TS),
    T.StructField("initial_resistance", D),
    T.StructField("cycle_life_expected", I),
    T.StructField("created_at", TS),
])

VEHICLE_REGIONS = T.StructType([
    T.StructField("vehicle_id", S),
    T.StructField("region", S),
    T.StructField("depot_code", S),
    T.StructField("assigned_at", TS),
])

MODEL_RESULTS = T.StructType([
    T.StructField("result_id", L),
    T.StructField("run_id", L),
    T.StructField("model_name", S),
    T.StructField("model_type", S),
    T.StructField("accuracy_percentage", D),
    T.StructField("test_r2", D),
    T.StructField("train_r2", D),
    T.StructField("mae", D),
    T.StructField("rmse", D),
    T.StructField("model_path", S),
    T.StructField("feature_importance", T.MapType(S, D)),
    T.StructField("training_features", T.ArrayType(S)),
    T.StructField("created_at", TS),
    T.StructField("is_active", T.BooleanType()),
])

INPUT_FEATURES = T.StructType([
    T.StructField("soh", D),
    T.StructField("voltage", D),
    T.StructField("current", D),
    T.StructField("temperature", D),
    T.StructField("internal_resistance", D),
    T.StructField("cycle_count", I),
    T.StructField("age_days", I),
])

PREDICTION_LOG = T.StructType([
    T.StructField("prediction_id", L),
    T.StructField("vehicle_id", S),
    T.StructField("model_name", S),
    T.StructField("run_id", L),
    T.StructField("predicted_soh", D),
    T.StructField("actual_soh", D),
    T.StructField("confidence_lower", D),
    T.StructField("confidence_upper", D),
    T.StructField("reading_timestamp", TS),
    T.StructField("prediction_timestamp", TS),
    T.StructField("input_features", INPUT_FEATURES),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", L),
    T.StructField("vehicle_id", S),
    T.StructField("model_name", S),
    T.StructField("requested_at", TS),
    T.StructField("days_ahead", I),
])

TABLES = {
    "telemetry": TELEMETRY,
    "vehicle_profiles": VEHICLE_PROFILES,
    "vehicle_regions": VEHICLE_REGIONS,
    "model_results": MODEL_RESULTS,
    "prediction_log": PREDICTION_LOG,
    "score_requests": SCORE_REQUESTS,
}
