"""Undefined statistics, padded text, NaN and tables stored in several files (rows are made up for the tests)."""

import os
import shutil

from helpers import reading, t, telemetry
from pyspark.sql import functions as F

from cellwatch.operators.fleet import composite_health
from cellwatch.operators.profile import correlation
from cellwatch.sources.sinks import read_csv, write_csv
from cellwatch.streaming import jobs


def rows():
    return [reading(k, "car_1", t(f"2024-01-01 0{k}:00"), soh=90.0 + k, voltage=350.0, power=float(k), depth_of_discharge=0.5) for k in range(1, 6)]


def test_correlation_is_null_where_undefined(spark):
    found = {(r.x, r.y): r.r for r in correlation(telemetry(spark, rows()), ["soh", "voltage", "power", "temperature"]).collect()}
    assert abs(found["soh", "power"] - 1) < 1e-12
    assert found["voltage", "voltage"] is None and found["soh", "voltage"] is None and found["temperature", "soh"] is None


def test_health_score_is_null_without_temperatures(spark):
    row = composite_health(telemetry(spark, rows())).first()
    assert row.temperature_score is None and row.overall_score is None and row.cycle_score == 75


def test_csv_keeps_white_space(spark, out_dir):
    path = write_csv(spark, spark.createDataFrame([(" bus ", t("2024-01-01 00:00:00.000123"))], "a string, b timestamp_ntz"), "x", out_dir)
    assert spark.read.option("header", True).csv(path).first().asDict() == {"a": " bus ", "b": "2024-01-01T00:00:00.000123"}


def test_alerts_from_late_files(spark, data_root, tmp_path):
    log = spark.read.parquet(os.path.join(data_root, "sf0.01", "prediction_log.parquet"))
    expected = {r[0] for r in log.where("predicted_soh < 80").select("prediction_id").collect()}
    data, out, table = str(tmp_path), str(tmp_path / "alerts"), tmp_path / "prediction_log.parquet"
    log.orderBy(F.desc("prediction_timestamp")).coalesce(1).write.option("maxRecordsPerFile", 200).parquet(str(tmp_path / "parts"))
    parts = sorted((tmp_path / "parts").glob("part-*.parquet"))
    assert len(parts) > 2
    table.mkdir()
    for part in parts[:-1]:
        shutil.copy(part, table)
    jobs.live_alerts_stream(spark, data, warning=80.0, out_dir=out)
    shutil.copy(parts[-1], table)
    found = [r.prediction_id for r in jobs.live_alerts_stream(spark, data, warning=80.0, out_dir=out).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_csv_reads_back_unchanged(spark, out_dir):
    names = ['a,b', 'say "x"', ' wide ', 'two\nlines', 'cr\r\nlf', 'back\\slash', 'end\\', '\\"', '#1', '', None]
    rows = spark.createDataFrame([(n, t("2024-01-01 00:00:00.000123"), None, 0.1 + k) for k, n in enumerate(names)],
                                 "a string, b timestamp_ntz, c double, d double")
    back = read_csv(spark, write_csv(spark, rows, "x", out_dir), rows.schema)
    assert sorted(back.collect(), key=lambda r: r.d) == rows.collect()


def test_resampling_by_week(spark):
    from cellwatch.operators.history import fleet_mean_resample
    rows = spark.sql("""SELECT * FROM VALUES (timestamp_ntz'2025-01-01 23:00:00', 90D), (timestamp_ntz'2025-01-05 23:59:59', 80D),
                        (timestamp_ntz'2025-01-13 00:00:00', 70D) AS t(timestamp, soh)""")
    got = [(str(r.bucket_start.date()), r.readings, r.soh) for r in fleet_mean_resample(rows, ["soh"], "week").orderBy("bucket_start").collect()]
    assert got == [("2024-12-30", 2, 85.0), ("2025-01-06", 0, None), ("2025-01-13", 1, 70.0)]


def test_most_frequent_text_fills_gaps(spark):
    from cellwatch.operators.quality import mode_impute
    rows = spark.createDataFrame([("b", None), ("a", None), ("b", None), ("a", None), (None, None)], "vehicle_id string, vehicle_type string")
    assert sorted((r.vehicle_id, r.vehicle_type) for r in mode_impute(rows).collect()) == [("a", None)] * 3 + [("b", None)] * 2
