"""Cleaning operators: merge and deduplicate, fill gaps, resample, time ranges, profiles."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.operators.series import running_totals

BAR_VALUES = ("open", "high", "low", "close", "volume", "amount")


def dedup_last(rows: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Keep the row greatest in ``order`` per key and count the copies.

    A max over a struct led by the order columns is combinable map-side, so
    each key is reduced before the shuffle and no key is ever gathered whole.
    """
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])).alias("_best")
    return rows.groupBy(*keys).agg(best, F.count(F.lit(1)).alias("copies")).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in list(order) + list(values)], "copies")


def fill_forward_backward(numbered: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Replace NULLs by the nearest earlier value of the series, else the nearest later one.

    The forward part is a running "latest non-NULL" (a max of ``(rn, value)``
    along the series); the backward part only ever applies to a series'
    leading gap, where the nearest later value is the first non-NULL value of
    the series.  ``numbered`` needs ``rn``.  Adds ``_was_null_<c>`` markers.
    """
    keys = list(keys)
    specs = [(f"_ff_{c}", F.when(F.col(c).isNotNull(), F.struct(F.col("rn").alias("r"), F.col(c).alias("v"))), "max")
             for c in columns]
    filled = running_totals(numbered, keys, specs)
    firsts = numbered.groupBy(*keys).agg(*[
        F.min(F.when(F.col(c).isNotNull(), F.struct(F.col("rn").alias("r"), F.col(c).alias("v")))).alias(f"_bf_{c}")
        for c in columns])
    filled = filled.join(firsts, on=keys, how="inner")
    for c in columns:
        filled = (filled.withColumn(f"_was_null_{c}", F.col(c).isNull())
                  .withColumn(c, F.coalesce(F.col(c), F.col(f"_ff_{c}.v"), F.col(f"_bf_{c}.v"))))
    return filled.drop(*[f"_ff_{c}" for c in columns], *[f"_bf_{c}" for c in columns])


def time_range(df: DataFrame, begin: datetime | str | None = None, end: datetime | str | None = None,
               ts: str = "ts") -> DataFrame:
    """Rows with ``begin <= ts < end``; a missing bound is not tested."""
    cond = F.lit(True)
    if begin is not None:
        cond = cond & (F.col(ts) >= F.lit(begin).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col(ts) < F.lit(end).cast("timestamp"))
    return df.where(cond)


def bucket_start(ts: Column, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the epoch-aligned bucket of ``size_ms`` holding ``ts``."""
    shifted = F.unix_millis(ts) - F.lit(offset_ms)
    return F.timestamp_millis(F.floor(shifted / F.lit(size_ms)).cast("long") * F.lit(size_ms) + F.lit(offset_ms))


def resample(bars: DataFrame, size_ms: int, keys: Sequence[str] = ("symbol",), offset_ms: int = 0) -> DataFrame:
    """Coarser bars: first open, max high, min low, last close, summed volumes; empty buckets give no row."""
    staged = bars.withColumn("_bucket", bucket_start(F.col("ts"), size_ms, offset_ms))
    return staged.groupBy(*keys, F.col("_bucket").alias("ts")).agg(
        F.min_by("open", "ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "ts").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("amount").alias("amount"),
        F.sum("taker_buy_volume").alias("taker_buy_volume"),
        F.count(F.lit(1)).alias("n_bars"),
    )


QUARTILES = (0.25, 0.5, 0.75)
VALUE_BUCKETS = 256  # per doubling of a value


def exact_quartiles(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Interpolated quartiles ``_q`` of ``value`` per key, by rank, so that no task holds all values of a key.

    Values are dealt out by narrow ranges, once for all steps: equal ones are counted and ranked within their range, and
    only the table of ranges is ordered per key.  Keys without a value give no row.
    """
    keys = list(keys)
    v = F.col("value")
    bucket = F.signum(v) * F.floor((F.log2(F.abs(v)) + 1100) * VALUE_BUCKETS)
    ranges = values.where(v.isNotNull()).select(*keys, "value", F.when(v == 0, F.lit(0.0)).otherwise(bucket).cast("long").alias("_b"))
    counted = ranges.repartition(*keys, "_b").groupBy(*keys, "_b", "value").agg(F.count(F.lit(1)).alias("_c"))
    of_key = Window.partitionBy(*keys)
    buckets = counted.groupBy(*keys, "_b").agg(F.sum("_c").alias("_n")).select(
        *keys, "_b", F.sum("_n").over(of_key).alias("_all"),
        (F.sum("_n").over(of_key.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias("_before"))
    inside = Window.partitionBy(*keys, "_b").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.join(buckets, [*keys, "_b"]).withColumn("_upto", F.col("_before") + F.sum("_c").over(inside))
    picks = []
    for q in QUARTILES:
        at = (F.col("_all") - 1) * F.lit(q)
        low, high = (F.min(F.when(F.col("_upto") > rank, v)) for rank in (F.floor(at), F.ceil(at)))
        share = F.max(at - F.floor(at))
        picks.append(low * (1 - share) + high * share)
    return ranked.groupBy(*keys).agg(F.array(*picks).alias("_q"))


def profile(bars: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("symbol",),
            exact: bool = True, accuracy: int = 100_000) -> DataFrame:
    """Per key and column: n, missing, mean, sample std, min, quartiles, max, time range.

    ``exact`` quartiles interpolate between order statistics found by rank; otherwise a
    bounded-memory sketch (relative rank error ``1/accuracy``) returns column
    values, which keeps a very long series from being held in one buffer.
    """
    keys = list(keys)
    long = bars.select(*keys, "ts", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])).alias("_c"))
    long = long.select(*keys, "ts", "_c.column_name", "_c.value")
    sketch = F.percentile_approx("value", F.array(*[F.lit(q) for q in QUARTILES]), F.lit(accuracy)).alias("_q")
    stats = long.groupBy(*keys, "column_name").agg(
        F.count("value").alias("n"),
        F.count_if(F.col("value").isNull()).alias("missing"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        *([] if exact else [sketch]),
        F.max("value").alias("max"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    if exact:
        stats = stats.join(exact_quartiles(long, [*keys, "column_name"]), [*keys, "column_name"], "left")
    return stats.select(
        *keys, "column_name", F.col("n").cast("long"), F.col("missing").cast("long"), "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min",
        F.col("_q")[0].cast("double").alias("p25"), F.col("_q")[1].cast("double").alias("p50"),
        F.col("_q")[2].cast("double").alias("p75"), "max", "first_ts", "last_ts")
