"""Skew-safe sequence operators against a pandas brute force.

The input is made up for the test: one busy vehicle holding most rows, a few
quiet ones, repeated timestamps, nulls and runs of nulls. Small block sizes
force every cross-block path (carries, halos) to run.
"""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from cellwatch.operators import history, sequence
from tests.helpers import reading, telemetry


def _rows(seed=7):
    rng = random.Random(seed)
    rows, rid = [], 0
    start = dt.datetime(2025, 1, 1)
    plan = [("bus_hot", 400), ("car_a", 30), ("car_b", 3), ("truck_c", 1), ("car_d", 60)]
    for vid, n in plan:
        ts = start
        for _ in range(n):
            rid += 1
            ts = ts + dt.timedelta(minutes=rng.choice([0, 7, 30, 61, 240]))
            soh = None if rng.random() < 0.15 else round(rng.uniform(70, 100), 2)
            volt = None if (rng.random() < 0.1 or 50 < rid < 70) else round(rng.uniform(300, 400), 1)
            rows.append(reading(rid, vid, ts, soh=soh, voltage=volt, internal_resistance=round(rng.uniform(0.1, 0.3), 3),
                                current=0.0 if rng.random() < 0.05 else round(rng.uniform(-5, 5), 2),
                                temperature=25.0, power=1.0))
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def frame(spark):
    rows = _rows()
    df = telemetry(spark, rows)
    pdf = df.toPandas().sort_values(["vehicle_id", "timestamp", "reading_id"]).reset_index(drop=True)
    return df, pdf


def _close(a, b):
    if a is None or (isinstance(a, float) and np.isnan(a)):
        return b is None or (isinstance(b, float) and np.isnan(b))
    if b is None or (isinstance(b, float) and np.isnan(b)):
        return False
    return abs(a - b) <= 1e-9 * max(1.0, abs(b))


def test_positions(frame):
    df, pdf = frame
    got = {r.reading_id: (r.pos, r.n) for r in sequence.with_positions(df).collect()}
    pdf = pdf.assign(pos=pdf.groupby("vehicle_id").cumcount() + 1, n=pdf.groupby("vehicle_id")["reading_id"].transform("size"))
    for r in pdf.itertuples():
        assert got[r.reading_id] == (r.pos, r.n)


def test_previous(frame):
    df, pdf = frame
    got = {r.reading_id: r.prev_soh for r in sequence.with_previous(df, ["soh"]).collect()}
    pdf = pdf.assign(prev=pdf.groupby("vehicle_id")["soh"].shift(1))
    for r in pdf.itertuples():
        assert _close(got[r.reading_id], r.prev)


@pytest.mark.parametrize("block_rows", [4, 25, 65536])
def test_rate_of_change(frame, block_rows):
    df, pdf = frame
    got = {r.reading_id: r.soh_rate_of_change for r in history.rate_of_change(df, ["soh"], 24, block_rows).collect()}
    f = pdf.groupby("vehicle_id")["soh"].ffill()
    base = f.groupby(pdf["vehicle_id"]).shift(24)
    pos = pdf.groupby("vehicle_id").cumcount() + 1
    for i, r in enumerate(pdf.itertuples()):
        cur, b = f.iloc[i], base.iloc[i]
        if pos.iloc[i] <= 24 or pd.isna(cur) or pd.isna(b) or (cur == 0 and b == 0):
            exp = 0.0
        elif b == 0:
            exp = None
        else:
            exp = cur / b - 1
        assert _close(got[r.reading_id], exp), (r.reading_id, got[r.reading_id], exp)


@pytest.mark.parametrize("block_rows", [3, 30, 65536])
def test_lag_backfill(frame, block_rows):
    df, pdf = frame
    got = {(r.reading_id, r.lag): r.value for r in history.lag_features(df, ["voltage"], [1, 6], block_rows).collect()}
    for k in (1, 6):
        raw = pdf.groupby("vehicle_id")["voltage"].shift(k)
        filled = raw.groupby(pdf["vehicle_id"]).bfill()
        for i, r in enumerate(pdf.itertuples()):
            assert _close(got[(r.reading_id, k)], filled.iloc[i]), (r.reading_id, k)


@pytest.mark.parametrize("window", [1, 5, 24])
def test_rolling(frame, window):
    df, pdf = frame
    numbered = sequence.with_positions(df)
    got = {r.reading_id: r for r in sequence.rolling_stats(numbered, ["soh"], window).collect()}
    g = pdf.groupby("vehicle_id")["soh"]
    stats = {
        "mean": g.transform(lambda s: s.rolling(window, min_periods=1).mean()),
        "std": g.transform(lambda s: s.rolling(window, min_periods=1).std()),
        "min": g.transform(lambda s: s.rolling(window, min_periods=1).min()),
        "max": g.transform(lambda s: s.rolling(window, min_periods=1).max()),
    }
    for i, r in enumerate(pdf.itertuples()):
        row = got[r.reading_id]
        for s, series in stats.items():
            exp = series.iloc[i]
            val = getattr(row, f"soh_{s}")
            if s == "std" and val is not None and not pd.isna(exp):
                assert abs(val - exp) <= 1e-6 * max(1.0, abs(exp))
            else:
                assert _close(val, None if pd.isna(exp) else float(exp)), (r.reading_id, s, val, exp)


def test_partition_invariance(spark, frame):
    df, _ = frame
    one = sorted(history.rate_of_change(df.repartition(1), ["soh"], 24, 7).collect())
    many = sorted(history.rate_of_change(df.repartition(9), ["soh"], 24, 7).collect())
    assert one == many


def test_training_sequences(frame):
    df, pdf = frame
    got = {r.reading_id: r for r in history.training_sequences(df, ["soh", "voltage"], 5, 4).collect()}
    pos = pdf.groupby("vehicle_id").cumcount()
    assert set(got) == set(pdf.loc[pos >= 5, "reading_id"])
    for vid, g in pdf.groupby("vehicle_id"):
        g = g.reset_index(drop=True)
        for i in range(5, len(g)):
            seq = got[g.reading_id[i]].sequence
            exp = [[None if pd.isna(x) else x for x in (g.soh[j], g.voltage[j])] for j in range(i - 5, i)]
            assert seq == exp
