"""Queries without reference SQL against brute-force Python computations."""

import os
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F
from cellwatch.plans import models
from cellwatch.sources.tables import read_table


def test_qq_table_matches_brute_force(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = {(r.model, r.i): r for r in models.qq_table(spark, d).collect()}
    log = (read_table(spark, d, "prediction_log").dropDuplicates(["prediction_id"])
           .filter(F.col("actual_soh").isNotNull()).toPandas())
    log["res"] = log.actual_soh - log.predicted_soh
    for model, g in log.groupby("model_name"):
        res = np.sort(g.res.to_numpy())
        n = len(res)
        p = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
        p[-1] = 0.5 ** (1 / n)
        p[0] = 1 - 0.5 ** (1 / n)
        theo = np.array([NormalDist().inv_cdf(x) for x in p])
        slope, intercept = np.polyfit(theo, res, 1)
        for i in range(n):
            row = got[(model, i + 1)]
            assert row.sample == pytest.approx(res[i], abs=1e-12)
            assert row.theoretical == pytest.approx(theo[i], abs=1e-9)
            assert row.slope == pytest.approx(slope, rel=1e-9)
            assert row.intercept == pytest.approx(intercept, rel=1e-6, abs=1e-9)


def test_clean_chain_matches_pandas(spark, data_root, tmp_path):
    from cellwatch.plans import quality
    from cellwatch.sources.schemas import NUMERIC_COLUMNS, READING_COLUMNS
    d = os.path.join(data_root, "sf0.01")
    got = quality.telemetry_clean(spark, d, str(tmp_path / "clean")).toPandas().set_index("reading_id").sort_index()
    raw = read_table(spark, d, "telemetry").dropDuplicates(["reading_id"]).toPandas()
    doubles = [c for c in NUMERIC_COLUMNS if c not in ("cycle_count", "age_days")]
    for c in doubles:
        raw[c] = raw[c].astype(float)
    # 1: keep the smallest reading_id of each group of equal readings (nulls and NaN equal).
    raw = raw.sort_values("reading_id").drop_duplicates(subset=READING_COLUMNS, keep="first")
    # 2: medians (NaN treated as missing).
    for c in NUMERIC_COLUMNS:
        med = raw[c].astype(float).median()
        if c in ("cycle_count", "age_days"):
            raw[c] = raw[c].fillna(int(np.floor(med + 0.5)))
        else:
            raw[c] = raw[c].fillna(med)
    # 3: modes, ties to the smallest value.
    for c in ("vehicle_id", "vehicle_type"):
        counts = raw[c].dropna().value_counts()
        top = sorted(counts[counts == counts.max()].index)[0]
        raw[c] = raw[c].fillna(top)
    # 4: winsorise to the 1st and 99th percentiles taken after step 2.
    for c in ("soh", "voltage", "current", "power", "temperature"):
        lo, hi = np.percentile(raw[c].dropna(), [1, 99])
        raw[c] = raw[c].clip(lo, hi)
    # 5: clamp soh.
    raw["soh"] = raw["soh"].clip(70, 100)
    exp = raw.set_index("reading_id").sort_index()
    assert list(got.index) == list(exp.index)
    for c in doubles + ["cycle_count", "age_days"]:
        np.testing.assert_allclose(got[c].astype(float), exp[c].astype(float), rtol=1e-9, atol=1e-12)
    assert (got["vehicle_type"] == exp["vehicle_type"]).all()
