"""Streaming jobs agree with their batch counterparts; store jobs round-trip and are idempotent."""

import os

import pytest
from pyspark.sql import functions as F

from cellwatch.operators import ingest, snapshot
from cellwatch.sources.schemas import SNAPSHOT_VALUE_COLUMNS, TELEMETRY_COLUMNS
from cellwatch.sources.tables import read_table
from cellwatch.streaming import jobs


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stream_ingest_matches_batch_and_restarts_cleanly(spark, small, tmp_path):
    out = str(tmp_path / "ingest")
    first = jobs.telemetry_stream_ingest(spark, small, out)
    batch = ingest.clean_rows(read_table(spark, small, "telemetry"))
    assert _rows(first, TELEMETRY_COLUMNS) == _rows(batch, TELEMETRY_COLUMNS)
    again = jobs.telemetry_stream_ingest(spark, small, out)
    assert again.count() == first.count()
    assert again.select("reading_id").distinct().count() == again.count()


def test_live_snapshot_matches_batch(spark, small, tmp_path):
    live = jobs.live_fleet_snapshot(spark, small, out_dir=str(tmp_path / "snap"))
    batch = snapshot.latest_snapshot(ingest.clean_rows(read_table(spark, small, "telemetry")))
    cols = ["vehicle_id", "timestamp", *SNAPSHOT_VALUE_COLUMNS]
    assert _rows(live, cols) == _rows(batch, cols)


def test_alerts_match_batch(spark, small, tmp_path):
    alerts = jobs.live_alerts_stream(spark, small, out_dir=str(tmp_path / "alerts"))
    log = read_table(spark, small, "prediction_log").dropDuplicates(["prediction_id"])
    assert alerts.count() == log.filter(F.col("predicted_soh") < 85).count()
    bands = {r.prediction_id: r.band for r in alerts.collect()}
    for r in log.filter(F.col("predicted_soh") < 85).collect():
        assert bands[r.prediction_id] == ("Critical" if r.predicted_soh < 80 else "Warning")


def test_trailing_monitor_matches_batch_windows(spark, small, tmp_path):
    live = jobs.trailing_hour_monitor(spark, small, str(tmp_path / "monitor"))
    clean = ingest.clean_rows(read_table(spark, small, "telemetry"))
    w = F.window(F.col("timestamp").cast("timestamp"), "1 hour", "15 minutes")
    batch = clean.groupBy(w.alias("w")).agg(F.count("*").alias("readings"),
                                           F.count_distinct("vehicle_id").alias("vehicles"))
    exp = {r.w.start.replace(tzinfo=None): (r.readings, r.vehicles) for r in batch.collect()}
    got = {r.window_start: (r.readings, r.vehicles) for r in live.collect()}
    assert got == exp


def test_create_tables_and_combine(spark, small, tmp_path):
    from cellwatch.operators.ingest import combine_batches
    from cellwatch.sources.sinks import create_tables, read_current
    made = create_tables(spark, str(tmp_path / "store"))
    assert set(made) == {"telemetry", "vehicle_profiles", "vehicle_regions", "model_results", "prediction_log",
                         "score_requests"}
    assert read_current(spark, made["telemetry"]).count() == 0
    t = read_table(spark, small, "telemetry")
    both = combine_batches(t.limit(10), t)
    assert both.count() == t.count() + 10
