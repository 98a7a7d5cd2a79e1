"""How much jobs move and write, besides what they return."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import os

from cellwatch.plans.monitoring import backtest
from cellwatch.plans.rollups import daily_partials, rollup
from cellwatch.sources.schemas import TELEMETRY


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_backtest_finds_the_next_reading_without_numbering_any(spark):
    forecasts = spark.createDataFrame([(1, "a", "m", 90.0, at("2025-01-01 22:00:00")), (2, "a", "m", 90.0, at("2025-01-03 00:00:00"))],
                                      "prediction_id long, vehicle_id string, model_name string, predicted_soh double, prediction_timestamp timestamp_ntz")
    readings = spark.createDataFrame(
        [(5, "a", at("2025-01-08 21:59:59"), 50.0), (7, "a", at("2025-01-09 21:59:59"), 88.0), (7, "a", at("2025-01-09 21:59:59"), 88.0),
         (9, "a", at("2025-01-10 00:00:00"), 86.0), (8, "a", at("2025-01-10 00:00:00"), 87.0), (3, "b", at("2025-01-08 23:00:00"), 10.0)],
        "reading_id long, vehicle_id string, timestamp timestamp_ntz, soh double")
    out = backtest(forecasts, readings, (7, 14))
    found = {r.horizon_days: r for r in out.collect()}
    assert (found[7].predictions, found[7].scored, found[7].flat_mae) == (2, 2, 2.5)
    assert (found[14].predictions, found[14].scored, found[14].mae) == (2, 0, None)
    assert "Join" not in plan(out)


def test_rollup_fills_empty_periods_without_a_join(spark):
    rows = [{"reading_id": k, "vehicle_id": "a", "timestamp": at(t), "soh": soh, "energy_consumed": 1.0}
            for k, t, soh in [(1, "2025-01-31 10:00:00", 90.0), (2, "2025-01-31 11:00:00", 80.0), (3, "2025-04-01 00:00:00", 70.0)]]
    readings = spark.createDataFrame([tuple(row.get(f.name) for f in TELEMETRY.fields) for row in rows], TELEMETRY)
    out = rollup(daily_partials(readings), "month")
    assert "Join" not in plan(out)
    assert [(str(r.period_start), r.readings, r.soh, r.energy_consumed) for r in out.orderBy("period_start").collect()] == [
        ("2025-01-01", 2, 85.0, 2.0), ("2025-02-01", 0, None, 0.0), ("2025-03-01", 0, None, 0.0), ("2025-04-01", 1, 70.0, 1.0)]
