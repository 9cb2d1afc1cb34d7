"""Top-reversal labels: local highs followed by a large enough drop.

A bar is a local peak when its high is the maximum of the ``k`` bars on each
side (ties are all peaks) and the series has ``k`` bars on both sides.  At a
peak, the drop is the fall from the high to the lowest close of the next ``k``
bars and the upside the further rise to the highest high of those bars, both in
percent of the high.  Frames are bounded, so they run per block of the series
with ``k``-row halos.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.operators.series import BLOCK, core_rows, with_halo

LOOKAROUND = 12


def with_peaks(numbered: DataFrame, keys: Sequence[str], k: int = LOOKAROUND) -> DataFrame:
    """Add ``is_peak``, ``drop_pct`` and ``upside_pct`` (NULL off peaks or when high is 0).

    ``numbered`` needs ``rn``, ``n``, ``high`` and ``close``.
    """
    halo = with_halo(numbered, before=k, after=k)
    w = Window.partitionBy(*keys, BLOCK).orderBy("rn")
    around = F.max("high").over(w.rowsBetween(-k, k))
    future_low_close = F.min("close").over(w.rowsBetween(1, k))
    future_high = F.max("high").over(w.rowsBetween(1, k))
    staged = halo.select("*", around.alias("_around"), future_low_close.alias("_flow"),
                         future_high.alias("_fhigh"))
    full = (F.col("rn") >= k) & (F.col("rn") <= F.col("n") - 1 - k)
    is_peak = full & (F.col("high") == F.col("_around"))
    has_high = F.col("high") != 0
    staged = (staged.withColumn("is_peak", is_peak)
              .withColumn("drop_pct", F.when(is_peak & has_high,
                                             (F.col("high") - F.col("_flow")) / F.col("high") * 100))
              .withColumn("upside_pct", F.when(is_peak & has_high,
                                               (F.col("_fhigh") - F.col("high")) / F.col("high") * 100))
              .drop("_around", "_flow", "_fhigh"))
    return core_rows(staged)


def reversal_label(min_drop: Column | float, max_upside: Column | float) -> Column:
    """1 at a peak whose drop reaches ``min_drop`` and upside stays within ``max_upside``."""
    min_drop = min_drop if isinstance(min_drop, Column) else F.lit(min_drop)
    max_upside = max_upside if isinstance(max_upside, Column) else F.lit(max_upside)
    hit = F.col("is_peak") & (F.col("drop_pct") >= min_drop) & (F.col("upside_pct") <= max_upside)
    return F.when(hit, F.lit(1)).otherwise(F.lit(0)).cast("long")


def future_max_drop() -> Column:
    """Drop at every peak (0 where unknown), 0 elsewhere."""
    return F.when(F.col("is_peak"), F.coalesce(F.col("drop_pct"), F.lit(0.0))).otherwise(F.lit(0.0))


def label_reversals(peaks: DataFrame, min_drop_pct: float = 3.0, max_upside_pct: float = 0.8) -> DataFrame:
    """Fixed-threshold labels over the output of :func:`with_peaks`."""
    return (peaks.withColumn("label", reversal_label(min_drop_pct, max_upside_pct))
            .withColumn("future_max_drop_pct", future_max_drop()))


def label_reversals_atr(peaks: DataFrame, k_drop: float = 1.5, k_upside: float = 0.4) -> DataFrame:
    """Labels with thresholds scaled by the bar's ATR percent (needs ``atr_pct``)."""
    m = F.greatest(F.col("atr_pct"), F.lit(1e-5))
    m = F.when(F.col("atr_pct").isNull(), F.lit(None).cast("double")).otherwise(m)
    return (peaks.withColumn("label", reversal_label(F.lit(k_drop) * m, F.lit(k_upside) * m))
            .withColumn("future_max_drop_pct", future_max_drop()))
