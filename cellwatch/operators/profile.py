"""Descriptive statistics, distributions and simple per-type aggregates of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.functions.bands import BAND_LABELS, alert_band, band_label, equal_width_band, fleet_band, health_status
from cellwatch.functions.columns import norm_type
from cellwatch.operators.ordering import grouped_quantiles
from cellwatch.session import saved
from cellwatch.sources.schemas import NUMERIC_COLUMNS

CORRELATED = ["soh", "voltage", "current", "power", "temperature", "internal_resistance",
              "cycle_count", "age_days"]
DISTRIBUTED = ["soh", "voltage", "current", "power", "temperature", "internal_resistance"]
TREND_X = ["temperature", "cycle_count", "age_days"]
SENSORS = ["soh", "voltage", "current", "power", "temperature", "humidity", "internal_resistance",
           "depth_of_discharge", "energy_consumed"]


def dataset_summary(readings: DataFrame) -> DataFrame:
    from cellwatch.functions.columns import epoch_seconds
    one = readings.agg(F.count("*").alias("readings"), F.count_distinct("vehicle_id").alias("vehicles"),
                       F.avg("soh").alias("avg_soh"), F.min("soh").alias("min_soh"), F.max("soh").alias("max_soh"),
                       F.min("age_days").alias("min_age_days"), F.max("age_days").alias("max_age_days"),
                       F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"))
    span = F.floor((epoch_seconds("last_timestamp") - epoch_seconds("first_timestamp")) / 86400).cast("long")
    return one.withColumn("span_days", span)


def per_type_counts(readings: DataFrame) -> DataFrame:
    return (readings.withColumn("vehicle_type", norm_type()).groupBy("vehicle_type")
            .agg(F.count("*").alias("readings"), F.count_distinct("vehicle_id").alias("vehicles")))


def mean_soh_by_type(readings: DataFrame) -> DataFrame:
    return (readings.withColumn("vehicle_type", norm_type()).groupBy("vehicle_type")
            .agg(F.avg("soh").alias("avg_soh"), F.count("*").alias("readings")))


def daily_health_by_type(readings: DataFrame) -> DataFrame:
    return (readings.select(F.to_date("timestamp").alias("date"), norm_type().alias("vehicle_type"), "soh")
            .groupBy("date", "vehicle_type").agg(F.avg("soh").alias("avg_soh"), F.count("*").alias("readings")))


def recent_means(readings: DataFrame, as_of=None) -> DataFrame:
    """Readings at or after ``as_of`` minus one hour (default: the newest timestamp)."""
    if as_of is None:
        bound = readings.agg(F.max("timestamp").alias("_asof"))
    else:
        bound = readings.sparkSession.range(1).select(F.lit(as_of).cast("timestamp_ntz").alias("_asof"))
    start = F.col("_asof") - F.expr("INTERVAL 1 HOUR")
    recent = readings.crossJoin(F.broadcast(bound)).filter(F.col("timestamp") >= start)
    return recent.agg(F.count("*").alias("readings"), F.count_distinct("vehicle_id").alias("vehicles"),
                      F.avg("soh").alias("avg_soh"), F.avg("temperature").alias("avg_temperature"),
                      F.avg("power").alias("avg_power"))


def approx_active_vehicles(telemetry: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date and overall: exact stored row count and HyperLogLog++ distinct vehicles."""
    dated = telemetry.select(F.to_date("timestamp").alias("date"), "vehicle_id")
    return (dated.rollup("date")
            .agg(F.count("*").alias("readings"),
                 F.approx_count_distinct("vehicle_id", rsd).alias("active_vehicles")))


def _unpivot_numeric(one: DataFrame, prefixes: list[str], columns: list[str]) -> DataFrame:
    rows = [F.struct(F.lit(c).alias("column_name"), *[F.col(f"{p}__{c}").alias(p) for p in prefixes])
            for c in columns]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def approx_quantiles(readings: DataFrame, columns: list[str] = NUMERIC_COLUMNS,
                     accuracy: int = 10000) -> DataFrame:
    """Exact non-null counts and Greenwald-Khanna quartiles in bounded memory."""
    aggs = []
    for c in columns:
        q = F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy)
        aggs += [F.count(c).alias(f"non_null__{c}"), q.alias(f"_q__{c}")]
    one = readings.agg(*aggs).select(
        *[F.col(f"non_null__{c}") for c in columns],
        *[F.col(f"_q__{c}")[i].alias(f"{n}__{c}") for c in columns for i, n in enumerate(["p25", "p50", "p75"])])
    return _unpivot_numeric(one, ["non_null", "p25", "p50", "p75"], columns)


def describe(readings: DataFrame, columns: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    from cellwatch.operators.quantiles import quantile_row
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"count__{c}"), F.avg(v).alias(f"mean__{c}"),
                 F.stddev_samp(v).alias(f"std__{c}"), F.min(v).alias(f"min__{c}"), F.max(v).alias(f"max__{c}")]
    one = readings.agg(*aggs).crossJoin(quantile_row(readings, columns, [0.25, 0.5, 0.75]))
    one = one.select("*", *[F.col(f"_q__{c}")[i].alias(f"{n}__{c}")
                            for c in columns for i, n in enumerate(["p25", "p50", "p75"])])
    return _unpivot_numeric(one, ["count", "mean", "std", "min", "p25", "p50", "p75", "max"], columns)


def correlation(readings: DataFrame, columns: list[str] = CORRELATED) -> DataFrame:
    """Pearson r for every ordered pair over pairwise-complete rows.

    Each reading is unpivoted into one row per unordered pair and a single grouped
    aggregate of four ``regr_*`` moments runs per pair. Spark combines it map-side
    right after the unpivot, so only (pairs x tasks) rows are shuffled, and the
    four-function aggregate stays inside whole-stage code generation.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    arr = F.array(*[F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.col(a).cast("double").alias("va"),
                             F.col(b).cast("double").alias("vb")) for a, b in pairs])
    long = readings.select(F.explode(arr).alias("p")).select("p.*")
    g = long.groupBy("x", "y").agg(F.regr_count("va", "vb").alias("n"), F.regr_sxy("va", "vb").alias("sxy"),
                                   F.regr_sxx("va", "vb").alias("sxx"), F.regr_syy("va", "vb").alias("syy"))
    n, sxy, sxx, syy = F.col("n"), F.col("sxy"), F.col("sxx"), F.col("syy")
    r = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
    r = F.when((F.col("x") == F.col("y")) & r.isNotNull(), F.lit(1.0)).otherwise(
        F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))))
    upper = g.select("x", "y", n.alias("n"), r.alias("r"))
    lower = upper.filter(F.col("x") != F.col("y")).select(F.col("y").alias("x"), F.col("x").alias("y"), "n", "r")
    return upper.unionByName(lower)


def trend_lines(readings: DataFrame, xs: list[str] = TREND_X) -> DataFrame:
    """Least squares of soh on each x per normalised type and for 'all', one pass."""
    typed = readings.withColumn("_t", norm_type())
    aggs = []
    for x in xs:
        xv, y = F.col(x).cast("double"), F.col("soh")
        aggs += [F.regr_count(y, xv).alias(f"n__{x}"), F.regr_slope(y, xv).alias(f"slope__{x}"),
                 F.regr_intercept(y, xv).alias(f"intercept__{x}"), F.regr_r2(y, xv).alias(f"r2__{x}"),
                 F.regr_sxx(y, xv).alias(f"sxx__{x}")]
    g = typed.groupingSets([["_t"], []], "_t").agg(F.grouping("_t").alias("_all"), *aggs)
    g = g.withColumn("vehicle_type", F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.col("_t")))
    rows = []
    for x in xs:
        ok = (F.col(f"n__{x}") >= 2) & (F.col(f"sxx__{x}") > 0)
        rows.append(F.struct(F.lit(x).alias("x_column"), F.col(f"n__{x}").alias("n"),
                             F.when(ok, F.col(f"slope__{x}")).alias("slope"),
                             F.when(ok, F.col(f"intercept__{x}")).alias("intercept"),
                             F.when(ok, F.col(f"r2__{x}")).alias("r2")))
    return g.select("vehicle_type", F.explode(F.array(*rows)).alias("p")).select("vehicle_type", "p.*")


def histogram(readings: DataFrame, column: str = "temperature", nbins: int = 30) -> DataFrame:
    """Equal-width histogram between min and max; the maximum falls in the last bin."""
    spark: SparkSession = readings.sparkSession
    vals = readings.select(F.col(column).alias("x")).filter(F.col("x").isNotNull())
    bounds = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / nbins
    binned = (vals.crossJoin(F.broadcast(bounds))
              .withColumn("bin", F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
                  F.least(F.floor((F.col("x") - F.col("lo")) / width) + 1, F.lit(nbins)).cast("int"))))
    counts = binned.groupBy("bin").agg(F.count("*").alias("count"))
    spine = spark.range(1, nbins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(bounds)
    # The spine has nbins rows and the counts at most nbins rows.
    return (spine.join(F.broadcast(counts), "bin", "left")
            .select("bin", (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
                    (F.col("lo") + F.col("bin") * width).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def histogram_by(rows: DataFrame, column: str, group: str, nbins: int = 30) -> DataFrame:
    """An equal-width histogram of ``column`` for each ``group``, between the group's own bounds, with empty bins."""
    vals = rows.select(group, F.col(column).cast("double").alias("x")).filter(F.col("x").isNotNull())
    bounds = vals.groupBy(F.col(group).alias("_g")).agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / nbins
    at = F.when(F.col("hi") == F.col("lo"), 1).otherwise(F.least(F.floor((F.col("x") - F.col("lo")) / width) + 1, F.lit(nbins)))
    counts = vals.join(bounds, vals[group].eqNullSafe(bounds["_g"])).groupBy("_g", "lo", "hi", at.cast("int").alias("bin")).count()
    empty = bounds.select("*", F.explode(F.sequence(F.lit(1), F.lit(nbins))).alias("bin"), F.lit(0).cast("long").alias("count"))
    return counts.unionByName(empty).groupBy("_g", "lo", "hi", "bin").agg(F.sum("count").alias("count")).select(
        F.col("_g").alias(group), "bin", (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("lo") + F.col("bin") * width).alias("upper"), "count")


def grouped_distribution(readings: DataFrame, variables: list[str] = DISTRIBUTED) -> DataFrame:
    """Box-plot statistics per (normalised type, variable)."""
    long = (readings.withColumn("vehicle_type", norm_type())
            .unpivot(["vehicle_type"], variables, "variable", "value")
            .filter(F.col("value").isNotNull()))
    q = F.col("quantiles")
    stats = saved(grouped_quantiles(long, ["vehicle_type", "variable"], "value", [0, 0.25, 0.5, 0.75, 1])).select(
        "vehicle_type", "variable", "n", q[0].alias("min"), q[1].alias("q1"), q[2].alias("median"), q[3].alias("q3"), q[4].alias("max"))
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    limits = stats.select(F.col("vehicle_type").alias("_lt"), F.col("variable").alias("_lv"),
                          lo.alias("_lo"), hi.alias("_hi"))
    # One row per (type, variable): a few dozen rows, so the join back is a broadcast.
    cond = [F.col("vehicle_type").eqNullSafe(F.col("_lt")), F.col("variable") == F.col("_lv")]
    whiskers = (long.join(F.broadcast(limits), cond)
                .groupBy("vehicle_type", "variable")
                .agg(F.min(F.when(F.col("value") >= F.col("_lo"), F.col("value"))).alias("lower_whisker"),
                     F.max(F.when(F.col("value") <= F.col("_hi"), F.col("value"))).alias("upper_whisker"),
                     F.count_if((F.col("value") < F.col("_lo")) | (F.col("value") > F.col("_hi"))).alias("outliers")))
    whiskers = whiskers.withColumnsRenamed({"vehicle_type": "_wt", "variable": "_wv"})
    cond2 = [F.col("vehicle_type").eqNullSafe(F.col("_wt")), F.col("variable") == F.col("_wv")]
    return stats.join(whiskers, cond2).drop("_wt", "_wv")


def equal_width_soh_bands(readings: DataFrame) -> DataFrame:
    bounds = readings.agg(F.min("soh").alias("_lo"), F.max("soh").alias("_hi"))
    banded = readings.crossJoin(F.broadcast(bounds)).withColumn("band", equal_width_band("soh", "_lo", "_hi"))
    return banded.select("reading_id", "soh", "band", band_label("band", BAND_LABELS).alias("label"))


def health_bands(readings: DataFrame, warning: float = 85.0, critical: float = 80.0) -> DataFrame:
    return readings.select("reading_id", "soh", health_status("soh").alias("health_status"),
                           fleet_band("soh", warning, critical).alias("fleet_band"),
                           alert_band("soh", warning, critical).alias("alert_band"))


def sensor_long(readings: DataFrame, sensors: list[str] = SENSORS) -> DataFrame:
    return readings.unpivot(["reading_id", "vehicle_id", "timestamp"], sensors, "variable", "value")


def vehicle_list(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    from cellwatch.operators.snapshot import event_order
    per = readings.groupBy("vehicle_id").agg(
        norm_type(F.max_by("vehicle_type", F.when(F.col("vehicle_type").isNotNull(), event_order()))).alias("vehicle_type"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
        F.count("*").alias("readings"))
    known = profiles.select("vehicle_id").distinct().withColumn("has_profile", F.lit(True))
    return (per.join(known, "vehicle_id", "left")
            .withColumn("has_profile", F.coalesce("has_profile", F.lit(False))))
