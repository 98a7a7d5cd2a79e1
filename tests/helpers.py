"""Builders of small telemetry frames for tests (values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from cellwatch.sources.schemas import TELEMETRY

FIELDS = [f.name for f in TELEMETRY.fields]


def reading(reading_id, vehicle_id, ts, **values):
    row = {name: None for name in FIELDS}
    row.update(reading_id=reading_id, vehicle_id=vehicle_id, timestamp=ts, created_at=ts, vehicle_type="car")
    row.update(values)
    return tuple(row[name] for name in FIELDS)


def telemetry(spark: SparkSession, rows):
    return spark.createDataFrame(rows, TELEMETRY)


def t(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def hand_rows():
    """The five-reading example: one car over ten days and one bus reading."""
    return [
        reading(1, "car_001", t("2024-01-01 00:10"), soh=100.0, voltage=350.0, current=100.0, power=35.0,
                temperature=25.0, depth_of_discharge=0.5, energy_consumed=1.0),
        reading(2, "car_001", t("2024-01-01 00:40"), soh=94.0, voltage=340.0, current=100.0, power=50.0,
                temperature=65.0, depth_of_discharge=0.5, energy_consumed=2.0),
        reading(3, "car_001", t("2024-01-01 02:10"), soh=93.0, voltage=360.0, current=0.0, power=0.0,
                temperature=-30.0, depth_of_discharge=0.9, energy_consumed=0.0),
        reading(4, "car_001", t("2024-01-11 00:00"), soh=82.0, voltage=350.0, current=None, power=20.0,
                temperature=None, depth_of_discharge=0.5, energy_consumed=1.0),
        reading(5, "bus_002", t("2024-01-01 00:20"), vehicle_type="bus", soh=85.0, voltage=400.0, current=-50.0,
                power=-20.0, temperature=41.0, depth_of_discharge=0.8, energy_consumed=1.0),
    ]
