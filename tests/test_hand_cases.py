"""Hand-computed expectations on tiny inputs built in the tests (all values are made up for the tests)."""

import math

import pytest
from pyspark.sql import functions as F

from cellwatch.functions import bands
from cellwatch.operators import anomalies, fleet, history, profile, quality, snapshot
from tests.helpers import hand_rows, telemetry


@pytest.fixture()
def hand(spark):
    return telemetry(spark, hand_rows())


def test_anomaly_feed(hand):
    ev = {(r.type, r.reading_id): (r.value, r.severity) for r in anomalies.anomaly_feed(hand).collect()}
    assert ev[("Sudden SoH Drop", 2)] == (-6.0, "Medium")
    assert ev[("Temperature Extreme", 2)] == (65.0, "High")
    assert ev[("Power Inconsistency", 2)] == (16.0, "Low")
    assert ev[("Temperature Extreme", 3)] == (-30.0, "Medium")
    assert ev[("Sudden SoH Drop", 4)] == (-11.0, "High")
    assert len(ev) == 5


def test_time_gaps(hand):
    rows = {r.vehicle_id: r for r in quality.time_gaps(hand).collect()}
    car = rows["car_001"]
    assert car.median_interval_seconds == 90 * 60 and car.gaps == 1 and car.intervals == 3
    assert rows["bus_002"].gaps == 0 and rows["bus_002"].median_interval_seconds is None


def test_snapshot_mixes_readings(hand):
    snap = {r.vehicle_id: r for r in snapshot.latest_snapshot(hand).collect()}["car_001"]
    assert (snap.soh, snap.current, snap.temperature) == (82.0, 0.0, -30.0)
    latest = {r.vehicle_id: r for r in snapshot.latest_reading(hand).collect()}["car_001"]
    assert latest.current is None and latest.temperature is None and latest.reading_id == 4


def test_degradation(hand):
    rows = {r.vehicle_id: r for r in history.degradation(hand).collect()}
    car = rows["car_001"]
    assert car.span_days == 9 and car.soh_loss == 18.0 and car.annual_rate == 730.0
    assert car.slope == -5.5 and car.remaining_years == 0.0 and car.health_status == "Poor"
    assert "bus_002" not in rows


def test_composite_health(hand):
    car = {r.vehicle_id: r for r in fleet.composite_health(hand).collect()}["car_001"]
    assert car.temperature_score == pytest.approx(90.0)
    assert car.stability_score == pytest.approx(97.6672, abs=1e-4)
    assert car.cycle_score == pytest.approx(70.0)
    assert car.overall_score == pytest.approx(84.3334, abs=1e-4)


def test_cumulative_and_lags(hand):
    cum = {r.reading_id: r.soh_cumulative_change for r in history.cumulative_change(hand).collect()}
    assert [round(cum[i], 6) for i in (1, 2, 3, 4)] == [0.0, -0.06, -0.07, -0.18]
    lags = {(r.reading_id, r.variable, r.lag): r.value for r in history.lag_features(hand).collect()}
    assert [lags[(i, "soh", 1)] for i in (1, 2, 3, 4)] == [100.0, 100.0, 94.0, 93.0]


def test_bands_at_the_boundary(spark):
    row = spark.range(1).select(F.lit(85.0).alias("soh")).select(
        bands.health_status().alias("h"), bands.fleet_band().alias("f"), bands.alert_band().alias("a")).first()
    assert (row.h, row.f, row.a) == ("Fair", "Warning", "Healthy")


def test_quartiles_and_winsor_bounds(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 10])], "reading_id long, soh double")
    prof = {r.column_name: r for r in quality.iqr_profile(df, ["soh"]).collect()}["soh"]
    assert (prof.q1, prof.q3, prof.outlier_count) == (1.75, 4.75, 1)
    clipped = sorted(r.soh for r in quality.winsorise(df, ["soh"]).collect())
    assert clipped[0] == pytest.approx(1.03) and clipped[-1] == pytest.approx(9.79)


def test_equal_width_bands(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([0, 2, 5, 10])], "reading_id long, soh double")
    got = {r.reading_id: r.band for r in profile.equal_width_soh_bands(df).collect()}
    assert [got[i] for i in range(4)] == [1, 1, 3, 5]


def test_inverse_normal(spark):
    from cellwatch.functions.normal import norm_ppf
    ps = [1e-10, 0.001, 0.025, 0.3, 0.5, 0.8, 0.975, 0.999999]
    df = spark.createDataFrame([(p,) for p in ps], "p double").select("p", norm_ppf("p").alias("z"))
    expected = {0.025: -1.959963984540054, 0.5: 0.0, 0.975: 1.959963984540054, 0.3: -0.5244005127080407,
                0.8: 0.8416212335729143, 0.001: -3.090232306167813}
    for r in df.collect():
        if r.p in expected:
            assert r.z == pytest.approx(expected[r.p], abs=1e-12)
        assert math.isfinite(r.z)
