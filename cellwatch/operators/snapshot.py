"""Per-vehicle latest state.

Both snapshots are plain grouped aggregates (``max_by`` on an event-order
struct), so Spark combines them map-side: a vehicle that sends a third of all
readings still leaves each map task with one partial row per vehicle, and the
shuffle carries at most (tasks x vehicles) rows. Repeated copies of a reading
cannot change a maximum, so neither needs the reading_id deduplication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.sources.schemas import SNAPSHOT_VALUE_COLUMNS, TELEMETRY_COLUMNS


def event_order(ts: str = "timestamp", tie: str = "reading_id"):
    """Event order of readings: time first, arrival id as the tie-breaker."""
    return F.struct(F.col(ts), F.col(tie))


def latest_snapshot(telemetry: DataFrame, key: str = "vehicle_id", more: Sequence[Column] = ()) -> DataFrame:
    """Per vehicle: latest timestamp, each column's latest non-null value, and the aggregates in ``more``.

    One row may combine values of different readings (a column that is null in
    the newest reading keeps its last known value).
    """
    order = event_order()
    aggs = [F.max("timestamp").alias("timestamp")]
    for c in SNAPSHOT_VALUE_COLUMNS:
        if c in telemetry.columns:
            aggs.append(F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c))
    return telemetry.groupBy(key).agg(*aggs, *more)


def latest_reading(telemetry: DataFrame, key: str = "vehicle_id") -> DataFrame:
    """Per vehicle: the complete newest reading by (timestamp, reading_id), nulls included."""
    cols = [c for c in TELEMETRY_COLUMNS if c != key and c in telemetry.columns]
    newest = F.max_by(F.struct(*[F.col(c) for c in cols]), event_order()).alias("r")
    return telemetry.groupBy(key).agg(newest).select(key, *[F.col("r")[c].alias(c) for c in cols])


def filter_readings(telemetry: DataFrame, types: Sequence[str] | None = None,
                    soh_range: tuple[float, float] | None = None,
                    age_range: tuple[float, float] | None = None,
                    date_range: tuple[str, str] | None = None) -> DataFrame:
    """Fleet filter applied to readings before the snapshot (inclusive ranges).

    ``types`` compares the trimmed, lower-cased type; an empty list keeps
    nothing, ``None`` keeps everything.
    """
    from cellwatch.functions.columns import norm_type
    out = telemetry
    if types is not None:
        out = out.filter(norm_type("vehicle_type").isin([t.lower() for t in types]))
    if soh_range is not None:
        out = out.filter(F.col("soh").between(soh_range[0], soh_range[1]))
    if age_range is not None:
        out = out.filter(F.col("age_days").between(age_range[0], age_range[1]))
    if date_range is not None:
        out = out.filter(F.to_date("timestamp").between(*[F.lit(d).cast("date") for d in date_range]))
    return out
