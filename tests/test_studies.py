"""Model studies: their laws on stored readings, and features that know nothing of the soh they predict."""

import os

import pytest
from pyspark.sql import functions as F

from cellwatch.operators.anomalies import anomaly_feed
from cellwatch.operators.history import holdout_split
from cellwatch.operators.ingest import clean_rows
from cellwatch.plans.dossier import vehicle_dossier
from cellwatch.sources.tables import load_readings, read_table

QUICK = {"maxIter": 5}


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_dossiers_hold_one_row_per_vehicle(spark, small, tmp_path):
    rows = {r.vehicle_id: r for r in vehicle_dossier(spark, small, out_dir=str(tmp_path / "dossiers")).collect()}
    raw = read_table(spark, small, "telemetry")
    assert rows.keys() == {r.vehicle_id for r in raw.select("vehicle_id").distinct().collect()}
    assert sum(r.anomalies for r in rows.values()) == anomaly_feed(load_readings(spark, small)).count()
    for kind in {r.vehicle_type for r in rows.values()}:
        assert sum(r.type_gap or 0 for r in rows.values() if r.vehicle_type == kind) == pytest.approx(0, abs=1e-6)
    history = spark.read.parquet(str(tmp_path / "dossiers" / "history"))
    assert history.agg(F.sum("readings")).first()[0] == clean_rows(raw).count()
