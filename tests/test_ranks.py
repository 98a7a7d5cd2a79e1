"""Ranks and quantiles of groups that span several tasks, against plain Python."""

import random

import numpy as np

from cellwatch.operators.history import head_tail
from cellwatch.operators.ordering import grouped_quantiles, value_ranks
from helpers import reading, t, telemetry


def test_groups_over_many_ranges(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["a", "a", "a", "b", None]), rng.choice([None, 5.0, 5.0, float(rng.randrange(400)), rng.random()])) for _ in range(3000)] + [("lone", 1.5), ("none", None)]
    values = {}
    for group, value in rows:
        if value is not None:
            values.setdefault(group, []).append(value)
    frame = spark.createDataFrame(rows, "kind string, x double")
    got = {(r.kind, r.x): (r.equal, r.below) for r in value_ranks(frame, ["kind"], "x").collect()}
    assert got == {(g, x): (own.count(x), sum(v < x for v in own)) for g, own in values.items() for x in set(own)}
    probs = [0, 0.25, 0.5, 0.9, 1]
    quantiles = {r.kind: r for r in grouped_quantiles(frame, ["kind"], "x", probs).collect()}
    assert quantiles.keys() == values.keys()
    for group, own in values.items():
        assert quantiles[group].n == len(own) and np.allclose(quantiles[group].quantiles, np.quantile(own, probs))


def test_head_and_tail_of_busy_and_quiet_vehicles(spark):
    rows = [reading(k, "busy", t("2025-01-01") if k % 3 else t("2025-01-02")) for k in range(1, 40)] + [reading(90, "quiet", t("2025-01-01"))]
    got = {(r.vehicle_id, r.end, r.position): r.reading_id for r in head_tail(telemetry(spark, rows).repartition(5), 2).collect()}
    assert got == {("busy", "head", 1): 1, ("busy", "head", 2): 2, ("busy", "tail", 1): 39, ("busy", "tail", 2): 36, ("quiet", "head", 1): 90, ("quiet", "tail", 1): 90}
