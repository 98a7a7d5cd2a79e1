"""Positions in a total order without funnelling a group through one task.

``row_number()`` over ``Window.partitionBy(group)`` sends a whole group to a
single task, and an unpartitioned window sends the whole table. Here rows are
first split into buckets that are monotone in the order (an hour of event time,
or an approximate-quantile range of a value), numbered inside each bucket, and
then shifted by the size of all earlier buckets of the group. The only
per-group window runs over the bucket counts, whose size is bounded by the
number of buckets, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.functions.columns import hour_index
from cellwatch.session import saved

DEFAULT_BUCKETS = 512


def time_buckets(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Bucket ``_b`` = hour of event time (monotone in time order)."""
    return df.withColumn("_b", hour_index(ts))


def value_buckets(df: DataFrame, value: str, group_cols: list[str] | None = None,
                  buckets: int = DEFAULT_BUCKETS, descending: bool = False) -> DataFrame:
    """Bucket ``_b`` = approximate-quantile range of ``value`` within its group.

    Equal values always share a bucket, nulls get the last bucket, and with
    ``descending`` the buckets run from the largest value down.
    """
    group_cols = group_cols or []
    probs = [i / buckets for i in range(1, buckets)]
    v = F.col(value) if not descending else -F.col(value)
    bounds = df.groupBy(*group_cols).agg(F.percentile_approx(v, probs, 10 * buckets).alias("_bounds"))
    if group_cols:
        joined = df.join(bounds, group_cols, "left")
    else:
        # A single row of bucket bounds: constant size, safe to broadcast.
        joined = df.crossJoin(F.broadcast(bounds))
    bucket = F.when(v.isNull(), F.lit(buckets)).otherwise(
        F.size(F.filter(F.coalesce("_bounds", F.array().cast("array<double>")), lambda b: b < v)))
    return joined.withColumn("_b", bucket.cast("long")).drop("_bounds")


def positions(df: DataFrame, group_cols: list[str], order: list[Column | str],
              name: str = "position") -> DataFrame:
    """Add 1-based ``name`` within each group in ``order``; needs a monotone ``_b``.

    Also adds ``_n``, the size of the row's group. Rows are numbered with
    ``row_number`` inside (group, bucket), then shifted by the running total of
    the earlier buckets' sizes.
    """
    w = Window.partitionBy(*group_cols, "_b").orderBy(*order)
    numbered = df.withColumn("_rn", F.row_number().over(w))
    counts = numbered.groupBy(*group_cols, "_b").agg(F.count("*").alias("_cnt"))
    before = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
               .withColumn("_n", F.sum("_cnt").over(Window.partitionBy(*group_cols)))
               .drop("_cnt"))
    keys = [*group_cols, "_b"]
    renamed = offsets.withColumnsRenamed({k: f"_o{k}" for k in keys})
    joined = numbered.join(renamed, [numbered[k].eqNullSafe(renamed[f"_o{k}"]) for k in keys], "inner")
    return (joined.withColumn(name, (F.col("_off") + F.col("_rn")).cast("long"))
            .drop("_rn", "_off", *[f"_o{k}" for k in keys]))


def value_ranks(rows: DataFrame, groups: list[str], value: str, times: str | None = None) -> DataFrame:
    """Every distinct value of a group with ``equal``, how often it occurs, and ``below``, how many smaller ones there are.

    Nulls are left out. Column ``times``, if named, says how often a row counts. The counted values are dealt to tasks by ranges of (group,
    value), so a group may span many tasks, and a frequent value is one row. The
    sizes of the ranges before give each task its start.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*groups, value).agg((F.sum(times) if times else F.count("*")).alias("equal"))
    placed = saved(counts.repartitionByRange(*groups, value).withColumn("_range", F.spark_partition_id()))
    sizes = placed.groupBy(*groups, "_range").agg(F.sum("equal").alias("_size"))
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*[F.col(g).alias(f"_start_{g}") for g in groups], F.col("_range").alias("_start_range"),
                          F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    own = [F.col(g).eqNullSafe(F.col(f"_start_{g}")) for g in groups]
    within = Window.partitionBy(*groups, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    inside = placed.withColumn("_inside", F.coalesce(F.sum("equal").over(within), F.lit(0)))
    return inside.join(starts, [F.col("_range") == F.col("_start_range"), *own]).select(
        *groups, value, "equal", (F.col("_start") + F.col("_inside")).alias("below"))


def grouped_quantiles(rows: DataFrame, groups: list[str], value: str, probs: list[float]) -> DataFrame:
    """One row per group that has a value: ``n``, and ``quantiles``, exact with linear interpolation.

    No task needs to hold all values of a group.
    """
    ranks = value_ranks(rows, groups, value)
    totals = ranks.groupBy(*groups).agg(F.sum("equal").alias("n"))
    totals = totals.select(*[F.col(g).alias(f"_total_{g}") for g in groups], "n")
    placed = ranks.join(totals, [F.col(g).eqNullSafe(F.col(f"_total_{g}")) for g in groups])

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("below") <= rank) & (rank < F.col("below") + F.col("equal")), F.col(value).cast("double")))

    found = []
    for k, p in enumerate(probs):
        place = (F.col("n") - 1) * F.lit(float(p))
        found += [at(F.floor(place)).alias(f"_low_{k}"), at(F.ceil(place)).alias(f"_high_{k}")]
    one = placed.groupBy(*groups, "n").agg(*found)
    values = []
    for k, p in enumerate(probs):
        place = (F.col("n") - 1) * F.lit(float(p))
        share, low, high = place - F.floor(place), F.col(f"_low_{k}"), F.col(f"_high_{k}")
        values.append(F.when(low == high, low).otherwise((1 - share) * low + share * high))
    return one.select(*groups, "n", F.array(*values).alias("quantiles"))
