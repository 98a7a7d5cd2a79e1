"""Approximate operators stay within their stated error of the exact answers."""

import os

from pyspark.sql import functions as F

from cellwatch.plans import profile
from cellwatch.sources.schemas import NUMERIC_COLUMNS
from cellwatch.sources.tables import load_readings, read_table


def test_approx_quantile_ranks_within_one_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    approx = {r.column_name: r for r in profile.approx_quantile_profile(spark, d).collect()}
    r = load_readings(spark, d)
    for c in NUMERIC_COLUMNS:
        row = approx[c]
        n = r.filter(F.col(c).isNotNull()).count()
        assert row.non_null == n
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            below = r.filter(F.col(c) < v).count()
            upto = r.filter(F.col(c) <= v).count()
            target = q * n
            assert below - 0.01 * n <= target <= upto + 0.01 * n, (c, q, v)


def test_approx_distinct_vehicles_within_five_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = {r.date: (r.readings, r.active_vehicles) for r in profile.approx_distinct_vehicles(spark, d).collect()}
    t = read_table(spark, d, "telemetry").withColumn("date", F.to_date("timestamp"))
    exact = {r.date: (r.readings, r.vehicles) for r in
             t.groupBy("date").agg(F.count("*").alias("readings"),
                                   F.count_distinct("vehicle_id").alias("vehicles")).collect()}
    total = t.agg(F.count("*"), F.count_distinct("vehicle_id")).first()
    exact[None] = (total[0], total[1])
    assert set(got) == set(exact)
    for k, (n, v) in exact.items():
        assert got[k][0] == n
        assert abs(got[k][1] - v) <= 0.05 * v
