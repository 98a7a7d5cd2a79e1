"""Data-quality profiles and the cleaning steps.

Table-wide statistics (quantiles, medians, modes) are single-row aggregates;
they are cross-joined back as one broadcast row, which has a constant size.
Table-wide quantiles are exact (linear interpolation) and found by bracket
narrowing in ``operators.quantiles``, so no task holds all distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwatch.functions.columns import round_half_up
from cellwatch.operators.ordering import grouped_quantiles
from cellwatch.session import saved
from cellwatch.sources.schemas import NUMERIC_COLUMNS, READING_COLUMNS

WINSORISED = ["soh", "voltage", "current", "power", "temperature"]
TEXT_IMPUTED = ["vehicle_id", "vehicle_type"]


def _long(one_row: DataFrame, names: list[str], fields: list[str]) -> DataFrame:
    """Turn a one-row frame with ``<field>__<name>`` columns into one row per name."""
    rows = [F.struct(F.lit(n).alias("column_name"), *[F.col(f"{f}__{n}").alias(f) for f in fields])
            for n in names]
    return one_row.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def missing_profile(readings: DataFrame, columns: list[str] = READING_COLUMNS) -> DataFrame:
    """Per column: Spark type name, null count (NaN counted as null) and share of rows."""
    types = {f.name: f.dataType.simpleString() for f in readings.schema.fields}
    aggs = [F.count("*").alias("_rows")]
    for c in columns:
        isnull = F.col(c).isNull()
        if isinstance(readings.schema[c].dataType, T.DoubleType):
            isnull = isnull | F.isnan(c)
        aggs.append(F.count_if(isnull).alias(f"null_count__{c}"))
        aggs.append(F.lit(types[c]).alias(f"data_type__{c}"))
    one = readings.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"data_type__{c}").alias("data_type"),
                     F.col(f"null_count__{c}").alias("null_count")) for c in columns]
    out = one.select("_rows", F.explode(F.array(*rows)).alias("r")).select("_rows", "r.*")
    return out.withColumn("null_percentage", 100.0 * F.col("null_count") / F.col("_rows")).drop("_rows")


def duplicate_summary(readings: DataFrame, columns: list[str] = READING_COLUMNS) -> DataFrame:
    """Readings, distinct combinations of ``columns`` (nulls and NaN equal), duplicates."""
    groups = readings.groupBy(*columns).agg(F.count("*").alias("_c"))
    return (groups.agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("total_rows"),
                       F.count("*").alias("distinct_rows"))
            .withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_rows"))
            .withColumn("duplicate_percentage",
                        F.try_divide(100.0 * F.col("duplicate_rows"), F.col("total_rows"))))


def quartile_bounds(readings: DataFrame, columns: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """One row: q1__c and q3__c for each column (exact, linear interpolation, bounded memory)."""
    from cellwatch.operators.quantiles import quantile_row
    one = quantile_row(readings, columns, [0.25, 0.75])
    return one.select(*[F.col(f"_q__{c}")[0].alias(f"q1__{c}") for c in columns],
                      *[F.col(f"_q__{c}")[1].alias(f"q3__{c}") for c in columns])


def iqr_profile(readings: DataFrame, columns: list[str] = NUMERIC_COLUMNS, rounded: bool = True) -> DataFrame:
    """Per numeric column: quartiles, 1.5 IQR bounds and values strictly outside them."""
    bounds = quartile_bounds(readings, columns)
    lo = {c: F.col(f"q1__{c}") - 1.5 * (F.col(f"q3__{c}") - F.col(f"q1__{c}")) for c in columns}
    hi = {c: F.col(f"q3__{c}") + 1.5 * (F.col(f"q3__{c}") - F.col(f"q1__{c}")) for c in columns}
    counts = (readings.crossJoin(F.broadcast(bounds))
              .agg(F.count("*").alias("_rows"),
                   *[F.first(f"q1__{c}").alias(f"q1__{c}") for c in columns],
                   *[F.first(f"q3__{c}").alias(f"q3__{c}") for c in columns],
                   *[F.count_if((F.col(c) < lo[c]) | (F.col(c) > hi[c])).alias(f"outlier_count__{c}")
                     for c in columns]))
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"q1__{c}").alias("q1"),
                     F.col(f"q3__{c}").alias("q3"), lo[c].alias("lower_bound"), hi[c].alias("upper_bound"),
                     F.col(f"outlier_count__{c}").alias("outlier_count")) for c in columns]
    out = counts.select("_rows", F.explode(F.array(*rows)).alias("r")).select("_rows", "r.*")
    pct = F.try_divide(100.0 * F.col("outlier_count"), F.col("_rows"))
    return out.withColumn("outlier_percentage", round_half_up(pct, 2) if rounded else pct).drop("_rows")


def quality_report(readings: DataFrame) -> DataFrame:
    """Per reading column: type, missing values, and IQR outliers for numeric columns."""
    missing = missing_profile(readings)
    iqr = iqr_profile(readings, rounded=False).select("column_name", "q1", "q3", "outlier_count",
                                                      "outlier_percentage")
    # Both sides have one row per column name: a few dozen rows.
    return missing.join(F.broadcast(iqr), "column_name", "left")


def time_gaps(readings: DataFrame) -> DataFrame:
    """Per vehicle: readings, intervals, median interval and intervals above twice it."""
    from cellwatch.operators.sequence import with_previous
    from cellwatch.functions.columns import epoch_seconds
    paired = with_previous(readings.select("reading_id", "timestamp", "vehicle_id"), ["timestamp"])
    iv = paired.withColumn("_iv", epoch_seconds("timestamp") - epoch_seconds("prev_timestamp"))
    iv = saved(iv.select("vehicle_id", "_iv"))
    medians = grouped_quantiles(iv, ["vehicle_id"], "_iv", [0.5]).select("vehicle_id", F.col("quantiles")[0].alias("median_interval_seconds"))
    per = (iv.groupBy("vehicle_id").agg(F.count("*").alias("readings"), F.count("_iv").alias("intervals"))
           .join(medians, "vehicle_id", "left"))
    gaps = (iv.join(per.select("vehicle_id", "median_interval_seconds"), "vehicle_id")
            .groupBy("vehicle_id")
            .agg(F.count_if(F.col("_iv") > 2 * F.col("median_interval_seconds")).alias("gaps")))
    return per.join(gaps, "vehicle_id").select("vehicle_id", "readings", "intervals",
                                               "median_interval_seconds", "gaps")


def quality_summary(readings: DataFrame, raw_for_duplicates: DataFrame | None = None) -> DataFrame:
    """One row: rows, duplicates, gaps, columns over the limits, points and grade."""
    missing = missing_profile(readings).agg(
        F.count_if(F.col("null_percentage") > 10).cast("int").alias("columns_over_10pct_missing"),
        F.max("null_percentage").alias("max_missing_pct"),
        F.max(F.col("null_percentage") > 20).alias("_m20"),
        F.max(F.col("null_percentage") > 10).alias("_m10"))
    outliers = iqr_profile(readings, rounded=False).agg(
        F.count_if(F.col("outlier_percentage") > 5).cast("int").alias("columns_over_5pct_outliers"),
        F.max("outlier_percentage").alias("max_outlier_pct"),
        F.max(F.col("outlier_percentage") > 10).alias("_o10"))
    dups = duplicate_summary(raw_for_duplicates if raw_for_duplicates is not None else readings)
    gaps = time_gaps(readings).agg(F.coalesce(F.sum("gaps"), F.lit(0)).cast("long").alias("time_gaps"))
    one = missing.crossJoin(outliers).crossJoin(dups).crossJoin(gaps)
    points = (F.when(F.col("_m20"), 2).when(F.col("_m10"), 1).otherwise(0)
              + F.when(F.col("duplicate_rows") > 0.05 * F.col("total_rows"), 1).otherwise(0)
              + F.when(F.coalesce(F.col("_o10"), F.lit(False)), 1).otherwise(0)
              + F.when(F.col("time_gaps") > 10, 1).otherwise(0)).cast("int")
    grade = (F.when(F.col("points") == 0, "Excellent").when(F.col("points") == 1, "Good")
             .when(F.col("points") == 2, "Fair").otherwise("Poor"))
    return (one.withColumn("points", points).withColumn("grade", grade)
            .select("total_rows", "duplicate_rows", "time_gaps", "columns_over_10pct_missing",
                    "columns_over_5pct_outliers", "max_missing_pct", "max_outlier_pct", "points", "grade"))


# ---- cleaning -------------------------------------------------------------------------------

def deduplicate(readings: DataFrame, columns: list[str] = READING_COLUMNS) -> DataFrame:
    """Of readings equal in ``columns`` (nulls and NaN equal) keep the smallest reading_id."""
    others = [c for c in readings.columns if c not in columns]
    keep = F.min_by(F.struct(*[F.col(c) for c in others]), F.col("reading_id")).alias("_k")
    grouped = readings.groupBy(*columns).agg(keep)
    return grouped.select(*[F.col(c) if c in columns else F.col(f"_k.{c}").alias(c) for c in readings.columns])


def median_impute(readings: DataFrame, columns: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Nulls become the column's median (ints rounded half up); all-null columns stay null."""
    from cellwatch.operators.quantiles import quantile_row
    med = quantile_row(readings, columns, [0.5]).select(*[F.col(f"_q__{c}")[0].alias(f"_med__{c}") for c in columns])
    joined = readings.crossJoin(F.broadcast(med))
    out = []
    for f in readings.schema.fields:
        c = f.name
        if c in columns:
            fill = F.col(f"_med__{c}")
            if isinstance(f.dataType, (T.IntegerType, T.LongType)):
                fill = F.round(fill, 0).cast(f.dataType)
            out.append(F.coalesce(F.col(c), fill).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def mode_impute(readings: DataFrame, columns: list[str] = TEXT_IMPUTED) -> DataFrame:
    """Nulls become the most frequent value; ties go to the smallest value.

    Values are counted in groups of their own, so no task holds all of them.
    """
    joined = readings
    for c in columns:
        counts = readings.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count("*").alias("_n"))
        mode = counts.agg(F.min_by(c, F.struct(-F.col("_n"), F.col(c))).alias(f"_mode__{c}"))
        joined = joined.crossJoin(F.broadcast(mode))
    return joined.select(*[F.coalesce(F.col(c), F.col(f"_mode__{c}")).alias(c) if c in columns else F.col(c)
                           for c in readings.columns])


def winsorise(readings: DataFrame, columns: list[str] = WINSORISED, low: float = 0.01,
              high: float = 0.99) -> DataFrame:
    """Clip each column to its own ``low`` and ``high`` percentiles; nulls stay null."""
    from cellwatch.operators.quantiles import quantile_row
    bounds = quantile_row(readings, columns, [low, high], prefix="_p__")
    joined = readings.crossJoin(F.broadcast(bounds))
    out = []
    for c in readings.columns:
        if c in columns:
            v = F.col(c)
            clipped = F.least(F.greatest(v, F.col(f"_p__{c}")[0]), F.col(f"_p__{c}")[1])
            out.append(F.when(v.isNull(), v).otherwise(clipped).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def clamp_soh(readings: DataFrame, low: float = 70.0, high: float = 100.0) -> DataFrame:
    v = F.col("soh")
    return readings.withColumn("soh", F.when(v.isNull(), v).otherwise(F.least(F.greatest(v, F.lit(low)), F.lit(high))))


def clean(readings: DataFrame) -> DataFrame:
    """Deduplicate, impute by median and mode, winsorise, clamp soh, in that order.

    Steps that take table-wide statistics read their input several times, so it is saved first.
    """
    unique = saved(deduplicate(readings))
    filled = saved(unique.transform(median_impute).transform(mode_impute))
    return filled.transform(winsorise).transform(clamp_soh)
