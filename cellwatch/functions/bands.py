"""Health bands and equal-width binning.

The fleet page and the predictor disagree at the thresholds on purpose: the
fleet band gives a boundary value the worse band, the alert band the better.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellwatch.functions.columns import col

WARNING = 85.0
CRITICAL = 80.0

# Five health labels by state-of-health floor: 95, 90, 85, 80, below.
HEALTH_STATUS = [(95.0, "Excellent"), (90.0, "Good"), (85.0, "Fair"), (80.0, "Poor")]
# Labels of the five equal-width bands, lowest first.
BAND_LABELS = ["Very Low", "Low", "Medium", "High", "Very High"]
AGE_BAND_LABELS = ["very_new", "new", "medium", "old", "very_old"]


def health_status(soh: str | Column = "soh") -> Column:
    s = col(soh)
    expr = F.when(s.isNull(), F.lit(None).cast("string"))
    for floor, label in HEALTH_STATUS:
        expr = expr.when(s >= floor, label)
    return expr.otherwise("Critical")


def fleet_band(soh: str | Column = "soh", warning: float = WARNING, critical: float = CRITICAL) -> Column:
    """Healthy above warning, Warning above critical, else Critical; null stays null."""
    s = col(soh)
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s > warning, "Healthy").when(s > critical, "Warning").otherwise("Critical"))


def alert_band(soh: str | Column = "soh", warning: float = WARNING, critical: float = CRITICAL) -> Column:
    """Critical below critical, Warning below warning, else Healthy; null stays null."""
    s = col(soh)
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s < critical, "Critical").when(s < warning, "Warning").otherwise("Healthy"))


def equal_width_band(x: str | Column, lo: str | Column, hi: str | Column, bins: int = 5) -> Column:
    """1-based right-closed bin of x between lo and hi; lo is in bin 1.

    When lo equals hi every value lands in the middle bin. Null x gives null.
    """
    v, a, b = col(x), col(lo), col(hi)
    width = (b - a) / bins
    expr = F.when(v.isNull(), F.lit(None).cast("int")).when(a == b, F.lit((bins + 1) // 2))
    for k in range(1, bins):
        expr = expr.when(v <= a + width * k, F.lit(k))
    return expr.otherwise(F.lit(bins))


def band_label(band: str | Column, labels: list[str] = BAND_LABELS) -> Column:
    b = col(band)
    expr = F.when(b.isNull(), F.lit(None).cast("string"))
    for i, label in enumerate(labels, start=1):
        expr = expr.when(b == i, label)
    return expr
