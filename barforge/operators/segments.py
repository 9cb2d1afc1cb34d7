"""Structural-break segmentation of candle series.

A series is cut where its data stops being usable for training: a price jump
between one bar's close and the next bar's open, a long run of bars with no
traded volume, or a long run of exactly equal closes.  A flagged bar *starts* a
new segment; segments shorter than a minimum length are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.operators.series import block_window, core_rows, running_totals, with_halo

IDLE_VOLUME = 1e-8


def with_previous_close(numbered: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``prev_close`` (NULL on a series' first bar) using one-row halos."""
    halo = with_halo(numbered, before=1, after=0)
    return core_rows(halo.withColumn("prev_close", F.lag("close").over(block_window(keys))))


def price_jump(threshold: float = 0.10) -> Column:
    """``abs(open / prev_close - 1) > threshold``; never on the first bar.

    A previous close of 0 is a break unless the open is 0 as well.
    """
    ratio = F.try_divide(F.col("open"), F.col("prev_close"))
    return (F.when(F.col("prev_close").isNull(), F.lit(False))
            .when(F.col("prev_close") == 0, F.col("open") != 0)
            .otherwise(F.abs(ratio - 1) > F.lit(threshold)))


def run_lengths(df: DataFrame, keys: Sequence[str], idle: bool = True, stagnant: bool = True,
                idle_volume: float = IDLE_VOLUME) -> DataFrame:
    """Add ``idle_run_len`` and/or ``flat_run_len``.

    ``idle_run_len``: consecutive bars with ``volume <= idle_volume`` ending at
    this bar (0 on an active bar).  ``flat_run_len``: length of the run of
    exactly equal closes ending at this bar (1 when the close changed).  Both
    come from a running maximum of the row number of the last run start.
    ``df`` needs ``rn`` and ``prev_close``.
    """
    specs = []
    is_idle = F.col("volume") <= F.lit(idle_volume)
    if idle:
        specs.append(("_last_active", F.when(~is_idle, F.col("rn")), "max"))
    if stagnant:
        changed = F.col("prev_close").isNull() | (F.col("close") != F.col("prev_close"))
        specs.append(("_last_change", F.when(changed, F.col("rn")), "max"))
    out = running_totals(df, keys, specs)
    if idle:
        out = out.withColumn("idle_run_len", F.when(
            is_idle, F.col("rn") - F.coalesce(F.col("_last_active"), F.lit(-1))).otherwise(F.lit(0)).cast("long"))
    if stagnant:
        out = out.withColumn("flat_run_len", (F.col("rn") - F.col("_last_change") + 1).cast("long"))
    return out.drop(*[s[0] for s in specs])


def segment_ids(df: DataFrame, keys: Sequence[str], flag: Column) -> DataFrame:
    """``segment_id`` = number of flagged bars up to and including this one."""
    return running_totals(df, keys, [("segment_id", flag.cast("long"), "sum")]).withColumn(
        "segment_id", F.col("segment_id").cast("long"))


def with_segment_length(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``segment_len``, the bar count of each (series, segment).

    The length table has one row per segment; adaptive execution broadcasts it
    or splits skewed join partitions when one segment is very long.
    """
    lengths = df.groupBy(*keys, "segment_id").agg(F.count(F.lit(1)).alias("segment_len"))
    return df.join(lengths, on=list(keys) + ["segment_id"], how="inner")


def split_on_breaks(numbered: DataFrame, keys: Sequence[str] = ("symbol",), jump_threshold: float | None = 0.10,
                    illiquid_k: int | None = None, stagnant_k: int | None = None,
                    min_segment_len: int = 512, idle_volume: float = IDLE_VOLUME) -> DataFrame:
    """Flag breaks, number segments and keep segments of at least ``min_segment_len`` bars.

    ``None`` turns a rule off.  The stagnant rule never flags the first bar of a
    run, so ``stagnant_k`` of 1 acts as 2.
    """
    keys = list(keys)
    df = with_previous_close(numbered, keys)
    if illiquid_k is not None or stagnant_k is not None:
        df = run_lengths(df, keys, idle=illiquid_k is not None, stagnant=stagnant_k is not None,
                         idle_volume=idle_volume)
    flag = F.lit(False)
    if jump_threshold is not None:
        flag = flag | price_jump(jump_threshold)
    if illiquid_k is not None:
        flag = flag | (F.col("idle_run_len") >= illiquid_k)
    if stagnant_k is not None:
        flag = flag | (F.col("flat_run_len") >= max(stagnant_k, 2))
    df = segment_ids(df, keys, flag)
    df = with_segment_length(df, keys)
    return df.where(F.col("segment_len") >= min_segment_len)
