"""Validation and normalisation of raw telemetry rows.

A row is either clean or carries a ``reason``; clean rows get NaN as null and a
normalised vehicle_type. Nothing is clipped or imputed here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.functions.columns import KNOWN_TYPES, WHITESPACE, norm_type
from cellwatch.sources.schemas import TELEMETRY, TELEMETRY_COLUMNS
from cellwatch.sources.tables import nulls_for_nan

MAX_AHEAD = "INTERVAL 1 HOUR"      # event time may run this far past arrival
MAX_BEHIND = "INTERVAL 30 DAYS"    # older event times are reset device clocks


def typed(raw: DataFrame) -> DataFrame:
    """Cast every column to its declared type, in declared order."""
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TELEMETRY.fields])


def failure_reason() -> Column:
    vid = F.trim(F.col("vehicle_id"), F.lit(WHITESPACE))
    ts, arrived = F.col("timestamp"), F.col("created_at")
    return (F.when(F.col("reading_id").isNull(), "missing reading_id")
            .when(vid.isNull() | (vid == ""), "missing vehicle_id")
            .when(ts.isNull(), "missing timestamp")
            .when(arrived.isNull(), "missing created_at")
            .when(ts > arrived + F.expr(MAX_AHEAD), "timestamp more than 1 hour after arrival")
            .when(ts < arrived - F.expr(MAX_BEHIND), "timestamp more than 30 days before arrival"))


def with_reason(raw: DataFrame) -> DataFrame:
    """Typed, NaN-free rows with ``reason`` (null for rows that pass)."""
    t = nulls_for_nan(typed(raw))
    t = t.withColumn("vehicle_type", F.when(norm_type().isin(KNOWN_TYPES), norm_type()))
    return t.withColumn("reason", failure_reason())


def valid_rows(raw: DataFrame) -> DataFrame:
    """Rows that pass validation, copies included, with the 17 columns."""
    return with_reason(raw).filter(F.col("reason").isNull()).select(*TELEMETRY_COLUMNS)


def clean_rows(raw: DataFrame) -> DataFrame:
    """Rows that pass validation, one per reading_id, with the 17 columns."""
    return valid_rows(raw).dropDuplicates(["reading_id"])


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Rows that fail, one per reading_id (rows without an id are all kept), with the reason."""
    bad = with_reason(raw).filter(F.col("reason").isNotNull())
    return bad.dropDuplicates(["reading_id", "reason", "created_at", "timestamp", "vehicle_id"])


def combine_batches(*batches: DataFrame) -> DataFrame:
    """Union of telemetry batches by column name, typed to the declared schema (all rows kept)."""
    out = typed(batches[0])
    for b in batches[1:]:
        out = out.unionByName(typed(b))
    return out
