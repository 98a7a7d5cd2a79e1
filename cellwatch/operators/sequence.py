"""Per-vehicle ordered operations that stay parallel for very busy vehicles.

A vehicle's readings are ordered by event time, then reading_id. A window
``partitionBy('vehicle_id')`` would put a vehicle that sends a third of all
readings into a single task, so the operators here never partition by the
vehicle alone:

* ``with_previous`` pairs each reading with the one before it. Rows are
  windowed per (vehicle, hour); the first row of an hour takes the last row of
  the vehicle's previous non-empty hour from a small per-hour summary.
* ``with_positions`` numbers readings 1..n per vehicle (see ``ordering``).
* ``halo_blocks`` cuts each vehicle's numbered readings into blocks of a fixed
  number of rows and copies the last ``lookback`` rows of every block into the
  next one. A window per (vehicle, block) then sees every row it needs for a
  look-back of up to ``lookback`` rows, while no block exceeds
  ``block_rows + lookback`` rows.
* ``carry_forward`` / ``carry_backward`` fill nulls from the nearest earlier or
  later non-null value of the same vehicle, across block borders, through a
  per-block summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.functions.columns import hour_index
from cellwatch.operators.ordering import positions

KEY = "vehicle_id"
TS = "timestamp"
TIE = "reading_id"


def _order():
    return [F.col(TS), F.col(TIE)]


def with_previous(df: DataFrame, cols: list[str], key: str = KEY, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` = value of c in the vehicle's preceding reading (null for the first)."""
    prev = F.struct(*[F.col(c) for c in cols])
    w = Window.partitionBy(key, "_b").orderBy(*_order())
    x = df.withColumn("_b", hour_index(TS)).withColumn("_prev", F.lag(prev).over(w))
    last = x.groupBy(key, "_b").agg(F.max_by(prev, F.struct(*_order())).alias("_last"))
    carry = (last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(key).orderBy("_b")))
             .select(F.col(key).alias("_ck"), F.col("_b").alias("_cb"), "_carry"))
    joined = x.join(carry, (x[key] == carry["_ck"]) & (x["_b"] == carry["_cb"]), "left")
    filled = F.coalesce(F.col("_prev"), F.col("_carry"))
    return (joined.select(*df.columns, *[filled[c].alias(prefix + c) for c in cols]))


def with_positions(df: DataFrame, key: str = KEY, name: str = "pos", materialize: bool = True) -> DataFrame:
    """Add ``pos`` (1..n in event order) and ``n`` (readings of the vehicle).

    The numbered table feeds several windows, carries and joins downstream, so by
    default it is checkpointed to the shared folder once: later stages read it
    instead of repeating the deduplication and numbering, and a lost executor
    does not send the lineage back to the raw scan.
    """
    out = positions(df.withColumn("_b", hour_index(TS)), [key], _order(), name)
    out = out.withColumnRenamed("_n", "n").drop("_b")
    if materialize:
        from cellwatch.session import shared_dir
        shared_dir(df.sparkSession)
        out = out.checkpoint(eager=True)
    return out


def halo_blocks(numbered: DataFrame, lookback: int, block_rows: int, key: str = KEY,
                pos: str = "pos") -> DataFrame:
    """Assign ``_blk`` and copy each block's last ``lookback`` rows into the next block.

    Copies carry ``_halo`` = true; drop them after the windowed computation.
    """
    if block_rows < lookback:
        raise ValueError("block_rows must be at least lookback")
    blk = F.floor((F.col(pos) - 1) / block_rows).cast("long")
    own = F.struct(blk.alias("_blk"), F.lit(False).alias("_halo"))
    if lookback == 0:
        return numbered.select("*", own.alias("_c")).select(*numbered.columns, "_c._blk", "_c._halo")
    offset = (F.col(pos) - 1) - blk * block_rows
    copy = F.when(offset >= block_rows - lookback, F.struct((blk + 1).alias("_blk"), F.lit(True).alias("_halo")))
    # One pass over the input emits each row once, plus its copy for the next block.
    out = numbered.select("*", F.explode(F.array_compact(F.array(own, copy))).alias("_c"))
    return out.select(*numbered.columns, "_c._blk", "_c._halo")


def block_window(key: str = KEY, pos: str = "pos"):
    return Window.partitionBy(key, "_blk").orderBy(pos)


def _carry(numbered: DataFrame, cols: list[str], block_rows: int, key: str, pos: str,
           forward: bool) -> DataFrame:
    blk = F.floor((F.col(pos) - 1) / block_rows).cast("long")
    x = numbered.withColumn("_cblk", blk)
    if forward:
        frame = Window.partitionBy(key, "_cblk").orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
        inner = [F.last(F.col(c), ignorenulls=True).over(frame).alias(f"_in_{c}") for c in cols]
        summary = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(pos))).alias(f"_s_{c}") for c in cols]
        across = Window.partitionBy(key).orderBy("_cblk").rowsBetween(Window.unboundedPreceding, -1)
        carried = [F.last(F.col(f"_s_{c}"), ignorenulls=True).over(across).alias(f"_c_{c}") for c in cols]
    else:
        # Frames ending at "unbounded following" are re-aggregated row by row; a running
        # frame over the reversed order gives the same values incrementally.
        frame = Window.partitionBy(key, "_cblk").orderBy(F.col(pos).desc()).rowsBetween(
            Window.unboundedPreceding, 0)
        inner = [F.last(F.col(c), ignorenulls=True).over(frame).alias(f"_in_{c}") for c in cols]
        summary = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(pos))).alias(f"_s_{c}") for c in cols]
        across = Window.partitionBy(key).orderBy(F.col("_cblk").desc()).rowsBetween(Window.unboundedPreceding, -1)
        carried = [F.last(F.col(f"_s_{c}"), ignorenulls=True).over(across).alias(f"_c_{c}") for c in cols]
    x = x.select("*", *inner)
    blocks = x.groupBy(key, "_cblk").agg(*summary)
    carry = blocks.select(F.col(key).alias("_ck"), F.col("_cblk").alias("_cb"), *carried)
    joined = x.join(carry, (x[key] == carry["_ck"]) & (x["_cblk"] == carry["_cb"]), "left")
    return joined.select(*numbered.columns,
                         *[F.coalesce(F.col(f"_in_{c}"), F.col(f"_c_{c}")).alias(f"{c}_filled") for c in cols])


def carry_forward(numbered: DataFrame, cols: list[str], block_rows: int = 65536, key: str = KEY,
                  pos: str = "pos") -> DataFrame:
    """Add ``<c>_filled`` = last non-null value of c up to and including the row."""
    return _carry(numbered, cols, block_rows, key, pos, forward=True)


def carry_backward(numbered: DataFrame, cols: list[str], block_rows: int = 65536, key: str = KEY,
                   pos: str = "pos") -> DataFrame:
    """Add ``<c>_filled`` = first non-null value of c at or after the row."""
    return _carry(numbered, cols, block_rows, key, pos, forward=False)


def rolling_stats(numbered: DataFrame, cols: list[str], window_rows: int, key: str = KEY,
                  pos: str = "pos") -> DataFrame:
    """Trailing mean, sample std, min and max over the last ``window_rows`` readings.

    Linear in the row count whatever the window length: blocks of exactly
    ``window_rows`` rows carry the previous block as a halo. Count, sum and sum
    of squares (shifted by the block's first value to avoid cancellation) are
    running totals, and a frame is a difference of two of them. Minimum and
    maximum use the van Herk / Gil-Werman split: a frame is the suffix of the
    previous block plus the prefix of the current one.
    """
    w = window_rows
    blocks = halo_blocks(numbered, w - 1, w, key, pos)
    part = Window.partitionBy(key, "_blk")
    ordered = part.orderBy(pos)
    running = ordered.rowsBetween(Window.unboundedPreceding, 0)
    own = F.col("_halo") == F.lit(False)
    exprs = []
    for c in cols:
        v = F.col(c)
        shift = F.first(v, ignorenulls=True).over(part.orderBy(pos).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing))
        exprs += [
            shift.alias(f"_sh_{c}"),
        ]
    x = blocks.select("*", *exprs)
    stats = []
    for c in cols:
        d = F.col(c) - F.col(f"_sh_{c}")
        stats += [
            F.count(F.col(c)).over(running).alias(f"_n_{c}"),
            F.sum(d).over(running).alias(f"_s_{c}"),
            F.sum(d * d).over(running).alias(f"_q_{c}"),
            F.max(F.when(own, F.col(c))).over(running).alias(f"_pmax_{c}"),
            F.min(F.when(own, F.col(c))).over(running).alias(f"_pmin_{c}"),
            F.max(F.when(~own, F.col(c))).over(part.orderBy(F.col(pos).desc()).rowsBetween(
                Window.unboundedPreceding, 0)).alias(f"_smax_{c}"),
            F.min(F.when(~own, F.col(c))).over(part.orderBy(F.col(pos).desc()).rowsBetween(
                Window.unboundedPreceding, 0)).alias(f"_smin_{c}"),
        ]
    y = x.select("*", *stats)
    outs = []
    for c in cols:
        n = F.col(f"_n_{c}") - F.coalesce(F.lag(f"_n_{c}", w).over(ordered), F.lit(0))
        s = F.col(f"_s_{c}") - F.coalesce(F.lag(f"_s_{c}", w).over(ordered), F.lit(0.0))
        q = F.col(f"_q_{c}") - F.coalesce(F.lag(f"_q_{c}", w).over(ordered), F.lit(0.0))
        smax = F.lag(f"_smax_{c}", w - 1).over(ordered) if w > 1 else F.lit(None).cast("double")
        smin = F.lag(f"_smin_{c}", w - 1).over(ordered) if w > 1 else F.lit(None).cast("double")
        outs += [n.alias(f"_fn_{c}"), s.alias(f"_fs_{c}"), q.alias(f"_fq_{c}"),
                 F.greatest(F.col(f"_pmax_{c}"), smax).alias(f"{c}_max"),
                 F.least(F.col(f"_pmin_{c}"), smin).alias(f"{c}_min")]
    z = y.select("*", *outs).filter(own)
    final = []
    for c in cols:
        n, s, q = F.col(f"_fn_{c}"), F.col(f"_fs_{c}"), F.col(f"_fq_{c}")
        mean = F.when(n > 0, F.col(f"_sh_{c}") + s / n)
        var = F.when(n > 1, F.greatest((q - s * s / n) / (n - 1), F.lit(0.0)))
        final += [mean.alias(f"{c}_mean"), F.sqrt(var).alias(f"{c}_std"),
                  F.col(f"{c}_min"), F.col(f"{c}_max")]
    return z.select(*numbered.columns, *final)
