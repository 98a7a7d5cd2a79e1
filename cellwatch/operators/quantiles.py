"""Exact quantiles (linear interpolation) in bounded memory.

Spark's exact ``percentile`` merges a map of every distinct value of a group
into one task. Here each needed order statistic is located by narrowing a value
bracket around its rank, with passes shared by all columns:

* start: count, minimum and maximum of each column (the bracket is the full range);
* while a bracket holds more than ``limit`` values: ``percentile_approx``
  (Greenwald-Khanna) of the values inside the bracket proposes a narrower one,
  and one aggregate counts exactly the values below and inside it; a proposal
  that misses the rank is rejected and the old bracket is kept;
* finish: exact ``percentile`` over the values inside each bracket only.

Each narrowing round shrinks a bracket by a factor of about ``accuracy / 6``,
so at 1e12 values about three rounds reach the limit. Between passes only a few scalars
per column reach the Spark driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000
LIMIT = 1_000_000
MAX_ROUNDS = 6


def _one(df: DataFrame) -> dict:
    row = df.first()
    return row.asDict() if row is not None else {}


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float], limit: int = LIMIT,
                    accuracy: int = ACCURACY) -> dict[str, list[float | None]]:
    """{column: [quantile at each p]} by linear interpolation; None for an all-null column."""
    from pyspark import StorageLevel
    df = df.select(*columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _exact(df, columns, probs, limit, accuracy)
    finally:
        df.unpersist()


def _exact(df: DataFrame, columns: list[str], probs: list[float], limit: int, accuracy: int):
    cols = {c: F.col(c).cast("double") for c in columns}
    start = _one(df.agg(*[F.count(v).alias(f"n__{c}") for c, v in cols.items()],
                        *[F.min(v).alias(f"lo__{c}") for c, v in cols.items()],
                        *[F.max(v).alias(f"hi__{c}") for c, v in cols.items()]))
    # One target per (column, p): global 0-based ranks k and k + 1, and the current bracket.
    targets = []
    for c in columns:
        n = start[f"n__{c}"]
        if not n:
            continue
        for i, p in enumerate(probs):
            h = (n - 1) * p
            k = int(math.floor(h))
            targets.append({"c": c, "i": i, "k": k, "k2": min(k + 1, n - 1), "frac": h - k,
                            "lo": start[f"lo__{c}"], "hi": start[f"hi__{c}"], "below": 0, "inside": n})
    margin = 3.0 / accuracy
    for _ in range(MAX_ROUNDS):
        wide = [t for t in targets if t["inside"] > limit]
        if not wide:
            break
        # Targets of one column that share a bracket share one summary.
        groups: dict[tuple, list] = {}
        for t in wide:
            groups.setdefault((t["c"], t["lo"], t["hi"]), []).append(t)
        props = []
        for g, (key, members) in enumerate(groups.items()):
            c, lo, hi = key
            inside = F.when((cols[c] >= lo) & (cols[c] <= hi), cols[c])
            rels = []
            for t in members:
                span = max(t["inside"] - 1, 1)
                rels += [max(0.0, (t["k"] - t["below"]) / span - margin), min(1.0, (t["k2"] - t["below"]) / span + margin)]
            props.append(F.percentile_approx(inside, rels, accuracy).alias(f"p{g}"))
        got = _one(df.agg(*props))
        proposals = []
        for g, (key, members) in enumerate(groups.items()):
            values = got[f"p{g}"]
            for m, t in enumerate(members):
                proposals.append((t, values[2 * m], values[2 * m + 1]))
        counts = _one(df.agg(*[F.count_if(cols[t["c"]] < lo).alias(f"b{j}") for j, (t, lo, _) in enumerate(proposals)],
                             *[F.count_if((cols[t["c"]] >= lo) & (cols[t["c"]] <= hi)).alias(f"w{j}")
                               for j, (t, lo, hi) in enumerate(proposals)]))
        progressed = False
        for j, (t, lo, hi) in enumerate(proposals):
            below, inside = counts[f"b{j}"], counts[f"w{j}"]
            if below <= t["k"] and t["k2"] < below + inside and inside < t["inside"]:
                t.update(lo=lo, hi=hi, below=below, inside=inside)
                progressed = True
        if not progressed:
            break
    out = {c: [None] * len(probs) for c in columns}
    if not targets:
        return out
    finals = []
    for j, t in enumerate(targets):
        inside = F.when((cols[t["c"]] >= t["lo"]) & (cols[t["c"]] <= t["hi"]), cols[t["c"]])
        denom = max(t["inside"] - 1, 1)
        finals.append(F.percentile(inside, F.array(F.lit((t["k"] - t["below"]) / denom),
                                                   F.lit((t["k2"] - t["below"]) / denom))).alias(f"q{j}"))
    got = _one(df.agg(*finals))
    for j, t in enumerate(targets):
        a, b = got[f"q{j}"]
        out[t["c"]][t["i"]] = a + t["frac"] * (b - a)
    return out


def quantile_row(df: DataFrame, columns: list[str], probs: list[float], prefix: str = "_q__") -> DataFrame:
    """One-row DataFrame with an array of the quantiles of each column, named ``{prefix}{column}``."""
    values = exact_quantiles(df, columns, probs)
    return df.sparkSession.range(1).select(*[
        F.array(*[F.lit(v).cast("double") for v in values[c]]).alias(f"{prefix}{c}") for c in columns])
