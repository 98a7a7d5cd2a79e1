"""Per-vehicle history features and summaries built on the ordered-sequence helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.functions.bands import health_status
from cellwatch.functions.columns import epoch_seconds, norm_type, period_start, round_half_up
from cellwatch.operators.sequence import (block_window, carry_backward, carry_forward, halo_blocks,
                                          rolling_stats, with_positions)
from cellwatch.operators.snapshot import event_order

CHANGE_COLUMNS = ["soh", "internal_resistance", "voltage"]
LAG_COLUMNS = ["soh", "voltage", "current", "temperature", "internal_resistance"]
LAGS = [1, 6, 24]
ROLLING_COLUMNS = ["voltage", "current", "power", "temperature", "internal_resistance", "soh"]
SEQUENCE_FEATURES = ["soh", "voltage", "current", "temperature", "internal_resistance"]
BLOCK_ROWS = 65536


def cumulative_change(readings: DataFrame, cols: list[str] = CHANGE_COLUMNS) -> DataFrame:
    """(value - first) / first against the vehicle's first reading (0 when first is 0)."""
    first = readings.groupBy("vehicle_id").agg(
        F.min_by(F.struct(*[F.col(c).alias(f"_f_{c}") for c in cols]), event_order()).alias("_f"))
    joined = readings.join(first, "vehicle_id")
    outs = []
    for c in cols:
        f = F.col(f"_f._f_{c}")
        v = F.col(c)
        outs.append(F.when(v.isNull() | f.isNull(), F.lit(None).cast("double"))
                    .when(f == 0, F.lit(0.0)).otherwise((v - f) / f).alias(f"{c}_cumulative_change"))
    return joined.select("reading_id", *outs)


def rate_of_change(readings: DataFrame, cols: list[str] = CHANGE_COLUMNS, periods: int = 24,
                   block_rows: int = BLOCK_ROWS, numbered: DataFrame | None = None) -> DataFrame:
    """filled / filled ``periods`` readings earlier - 1 over forward-filled values.

    ``numbered`` may pass readings already numbered by ``with_positions``.
    """
    if numbered is None:
        numbered = with_positions(readings.select("reading_id", "vehicle_id", "timestamp", *cols))
    filled = carry_forward(numbered.select("reading_id", "vehicle_id", "pos", "n", *cols), cols, block_rows)
    blocks = halo_blocks(filled, periods, max(block_rows, periods))
    w = block_window()
    outs = []
    for c in cols:
        cur, base = F.col(f"{c}_filled"), F.lag(f"{c}_filled", periods).over(w)
        has_base = F.col("pos") > periods
        rate = (F.when(~has_base | cur.isNull() | base.isNull(), F.lit(0.0))
                .when((cur == 0) & (base == 0), F.lit(0.0))
                .when(base == 0, F.lit(None).cast("double"))
                .otherwise(cur / base - 1))
        outs.append(rate.alias(f"{c}_rate_of_change"))
    return blocks.select("reading_id", "_halo", *outs).filter(~F.col("_halo")).drop("_halo")


def lag_wide(readings: DataFrame, cols: list[str] = LAG_COLUMNS, lags: list[int] = LAGS,
             block_rows: int = BLOCK_ROWS, numbered: DataFrame | None = None) -> DataFrame:
    """Lagged values as columns ``{c}_lag_{k}``, gaps back-filled within the vehicle.

    value = the raw lag if present, else the nearest later reading's raw lag:
    that is the first non-null value at or after position ``pos - k`` (or 1),
    provided it lies within the first ``n - k`` readings.
    """
    if numbered is None:
        numbered = with_positions(readings.select("reading_id", "vehicle_id", "timestamp", *cols))
    tagged = numbered.select("reading_id", "vehicle_id", "pos", "n", *[F.when(F.col(c).isNotNull(), F.struct(F.col("pos").alias("p"), F.col(c).alias("v")))
                                    .alias(f"_pv_{c}") for c in cols])
    filled = carry_backward(tagged, [f"_pv_{c}" for c in cols], block_rows)
    blocks = halo_blocks(filled, max(lags), max(block_rows, max(lags)))
    w = block_window()
    lagged = []
    for c in cols:
        for k in lags:
            # The first k readings lie in the vehicle's first block, which starts with its first reading.
            src = F.when(F.col("pos") > k, F.lag(f"_pv_{c}_filled", k).over(w)).otherwise(F.first(f"_pv_{c}_filled").over(w))
            lagged.append(src.alias(f"_src_{c}_{k}"))
    staged = blocks.select("reading_id", "vehicle_id", "n", "_halo", *lagged).filter(~F.col("_halo"))
    values = [F.when(F.col(f"_src_{c}_{k}")["p"] <= F.col("n") - k, F.col(f"_src_{c}_{k}")["v"]).alias(f"{c}_lag_{k}")
              for c in cols for k in lags]
    return staged.select("reading_id", "vehicle_id", *values)


def lag_features(readings: DataFrame, cols: list[str] = LAG_COLUMNS, lags: list[int] = LAGS,
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Long format of ``lag_wide``: one row per reading, variable and lag."""
    wide = lag_wide(readings, cols, lags, block_rows)
    rows = [F.struct(F.lit(c).alias("variable"), F.lit(k).alias("lag"), F.col(f"{c}_lag_{k}").alias("value"))
            for c in cols for k in lags]
    out = wide.select("reading_id", "vehicle_id", F.explode(F.array(*rows)).alias("r"))
    return out.select("reading_id", "vehicle_id", "r.variable", "r.lag", "r.value")


def rolling_wide(numbered: DataFrame, window_days: list[int] = (7, 30), rows_per_day: int = 24,
                 cols: list[str] = ROLLING_COLUMNS) -> DataFrame:
    """Rolling features as columns ``{col}_rolling_{stat}_{d}d`` keyed by reading_id."""
    out = None
    for d in window_days:
        stats = rolling_stats(numbered, cols, rows_per_day * d)
        sel = stats.select("reading_id", *[F.col(f"{c}_{s}").alias(f"{c}_rolling_{s}_{d}d")
                                           for c in cols for s in ("mean", "std", "min", "max")])
        out = sel if out is None else out.join(sel, "reading_id")
    return out


def training_sequences(readings: DataFrame, features: list[str] = SEQUENCE_FEATURES, length: int = 24,
                       block_rows: int = BLOCK_ROWS) -> DataFrame:
    numbered = with_positions(readings.select("reading_id", "vehicle_id", "timestamp", *features))
    blocks = halo_blocks(numbered, length, max(block_rows, length))
    frame = block_window().rowsBetween(-length, -1)
    seq = F.collect_list(F.array(*[F.col(c).cast("double") for c in features])).over(frame)
    out = blocks.select("vehicle_id", "reading_id", F.col("soh").alias("label"), "pos", "_halo", seq.alias("sequence"))
    return out.filter(~F.col("_halo") & (F.col("pos") > length)).select("vehicle_id", "reading_id", "label", "sequence")


def with_split(readings: DataFrame, test_size: float = 0.2) -> DataFrame:
    """Add ``position``, ``split``, 'test' for a vehicle's last ceil(n * test_size) readings, and ``training``, the number of its others."""
    numbered = with_positions(readings)
    training = F.col("n") - F.ceil(F.col("n") * test_size)
    split = F.when(F.col("pos") > training, "test").otherwise("train")
    return numbered.select(*readings.columns, F.col("pos").alias("position"), split.alias("split"), training.alias("training"))


def holdout_split(readings: DataFrame, test_size: float = 0.2) -> DataFrame:
    """Last ceil(n * test_size) readings of each vehicle are 'test'."""
    return with_split(readings.select("reading_id", "vehicle_id", "timestamp"), test_size).select("reading_id", "vehicle_id", "position", "split")


def degradation(readings: DataFrame) -> DataFrame:
    """Per vehicle with at least two soh readings: loss, yearly rate, slope, remaining years."""
    with_soh = readings.filter(F.col("soh").isNotNull())
    numbered = with_positions(with_soh.select("reading_id", "vehicle_id", "timestamp", "vehicle_type", "soh"))
    order = event_order()
    g = numbered.groupBy("vehicle_id").agg(
        F.max_by("vehicle_type", F.when(F.col("vehicle_type").isNotNull(), order)).alias("vehicle_type"),
        F.min_by("soh", order).alias("first_soh"), F.max_by("soh", order).alias("last_soh"),
        F.min("timestamp").alias("_t0"), F.max("timestamp").alias("_t1"), F.count("*").alias("_n"),
        F.regr_slope(F.col("soh"), F.col("pos").cast("double")).alias("_slope"))
    g = g.filter(F.col("_n") >= 2)
    span = F.floor((epoch_seconds("_t1") - epoch_seconds("_t0")) / 86400).cast("long")
    g = g.withColumn("soh_loss", F.col("first_soh") - F.col("last_soh")).withColumn("span_days", span)
    rate = F.when(F.col("span_days") == 0, F.lit(0.0)).otherwise(F.col("soh_loss") / F.col("span_days") * 365)
    g = g.withColumn("annual_rate", rate)
    remaining = F.when(F.col("annual_rate") > 0, (F.col("last_soh") - 80) / F.col("annual_rate"))
    return g.select(
        "vehicle_id", "vehicle_type", round_half_up("first_soh", 2).alias("first_soh"),
        round_half_up("last_soh", 2).alias("last_soh"), round_half_up("soh_loss", 2).alias("soh_loss"),
        "span_days", round_half_up("annual_rate", 2).alias("annual_rate"),
        round_half_up("_slope", 4).alias("slope"), round_half_up(remaining, 1).alias("remaining_years"),
        (~(F.col("annual_rate") > 0)).alias("unbounded"), health_status("last_soh").alias("health_status"))


def annual_rate(readings: DataFrame) -> DataFrame:
    with_soh = readings.filter(F.col("soh").isNotNull())
    order = event_order()
    g = with_soh.groupBy("vehicle_id").agg(
        F.min_by("vehicle_type", F.when(F.col("vehicle_type").isNotNull(), order)).alias("vehicle_type"),
        F.min_by("soh", order).alias("_first"), F.max_by("soh", order).alias("_last"),
        F.min("timestamp").alias("_t0"), F.max("timestamp").alias("_t1"), F.count("*").alias("_n"))
    span = F.floor((epoch_seconds("_t1") - epoch_seconds("_t0")) / 86400)
    g = g.withColumn("_span", span).filter((F.col("_n") >= 2) & (F.col("_span") >= 1))
    return g.select("vehicle_id", norm_type("vehicle_type").alias("vehicle_type"),
                    ((F.col("_first") - F.col("_last")) / F.col("_span") * 365).alias("annual_rate"))


def head_tail(readings: DataFrame, n: int = 10) -> DataFrame:
    """The first and the last ``n`` readings of every vehicle.

    Spark limits each vehicle to ``n`` rows in every task before it shuffles, so a
    busy vehicle sends ``n`` rows a task and no reading needs a number.
    """
    ends = []
    for end, order in (("head", [F.asc("timestamp"), F.asc("reading_id")]), ("tail", [F.desc("timestamp"), F.desc("reading_id")])):
        place = F.row_number().over(Window.partitionBy("vehicle_id").orderBy(*order))
        ends.append(readings.select("vehicle_id", F.lit(end).alias("end"), place.alias("position"), "reading_id", "timestamp", "soh")
                    .where(F.col("position") <= n))
    return ends[0].unionByName(ends[1])


HOURLY_MEANS = ["soh", "voltage", "current", "power", "temperature", "humidity", "internal_resistance",
                "depth_of_discharge"]


def hourly_resample(readings: DataFrame, unit: str = "hour") -> DataFrame:
    """Per vehicle and hour (or day, week, month), empty periods between its first and last reading kept."""
    order = event_order()
    b = readings.withColumn("bucket_start", period_start(unit))
    agg = b.groupBy("vehicle_id", "bucket_start").agg(
        F.count("*").alias("readings"), *[F.avg(c).alias(c) for c in HOURLY_MEANS],
        F.coalesce(F.sum("energy_consumed"), F.lit(0.0)).alias("energy_consumed"),
        F.max_by("cycle_count", F.when(F.col("cycle_count").isNotNull(), order)).alias("cycle_count"),
        F.max_by("age_days", F.when(F.col("age_days").isNotNull(), order)).alias("age_days"),
        F.min_by("battery_capacity", F.when(F.col("battery_capacity").isNotNull(), order)).alias("battery_capacity"))
    # The spine has one row per vehicle and hour of its span: bounded by the time span, not by readings.
    spine = (agg.groupBy("vehicle_id").agg(F.min("bucket_start").alias("_a"), F.max("bucket_start").alias("_z"))
             .select("vehicle_id", F.explode(F.sequence("_a", "_z", F.expr(f"INTERVAL 1 {unit}"))).alias("bucket_start")))
    out = spine.join(agg, ["vehicle_id", "bucket_start"], "left")
    return out.select("vehicle_id", "bucket_start", F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
                      *HOURLY_MEANS, F.coalesce("energy_consumed", F.lit(0.0)).alias("energy_consumed"),
                      "cycle_count", "age_days", "battery_capacity")


def fleet_mean_resample(readings: DataFrame, columns: list[str], unit: str = "hour") -> DataFrame:
    """Fleet-wide means per hour (or day, week, month), empty periods kept."""
    b = readings.withColumn("bucket_start", period_start(unit))
    agg = b.groupBy("bucket_start").agg(F.count("*").alias("readings"),
                                        *[F.avg(F.col(c).cast("double")).alias(c) for c in columns])
    spine = (agg.agg(F.min("bucket_start").alias("_a"), F.max("bucket_start").alias("_z"))
             .select(F.explode(F.sequence("_a", "_z", F.expr(f"INTERVAL 1 {unit}"))).alias("bucket_start")))
    out = spine.join(agg, "bucket_start", "left")
    return out.select("bucket_start", F.coalesce("readings", F.lit(0)).cast("long").alias("readings"), *columns)


def degradation_vs_expected(readings: DataFrame, profiles: DataFrame, factor: float = 1.5) -> DataFrame:
    """Observed yearly soh loss of each vehicle against the rate its current profile expects.

    The current profile is the latest version by (created_at, profile_id). A vehicle
    is flagged when it loses soh more than ``factor`` times faster than expected.
    Vehicles without a profile or without a one-day observed span are left out.
    """
    observed = annual_rate(readings)
    current = (profiles.groupBy("vehicle_id")
               .agg(F.max_by(F.struct("degradation_rate", "usage_pattern"), F.struct("created_at", "profile_id"))
                    .alias("_p"))
               .select("vehicle_id", F.col("_p.degradation_rate").alias("expected_rate"),
                       F.col("_p.usage_pattern").alias("usage_pattern")))
    joined = observed.join(current, "vehicle_id", "inner")
    ratio = F.try_divide(F.col("annual_rate"), F.col("expected_rate"))
    return joined.select("vehicle_id", "vehicle_type", "usage_pattern", F.col("annual_rate").alias("observed_rate"),
                         "expected_rate", (F.col("annual_rate") - F.col("expected_rate")).alias("excess_rate"),
                         ratio.alias("rate_ratio"), F.coalesce(ratio > factor, F.lit(False)).alias("faster_than_expected"))
