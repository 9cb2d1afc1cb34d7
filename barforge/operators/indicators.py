"""Per-bar indicator features of the reversal labeller and the regime vector.

Series-wide features (averages over the whole history) use the blocked
exponential scan of :mod:`barforge.operators.ema`; features of a fixed-length
context (the regime vector) restart their averages at the context's first bar
and are computed as weighted sums over the context, which is exact because an
exponential average is a linear combination of its inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.operators.ema import ema, ema_alpha
from barforge.operators.series import block_window, core_rows, with_halo

ATR_SPAN = 14
TREND_SPAN = 50
MACRO_SPAN = 200
VOLUME_SPAN = 20


def true_range(high: Column, low: Column, prev_close: Column) -> Column:
    """``max(h - l, |h - prev_close|, |l - prev_close|)``; NULL without a previous close."""
    return F.when(prev_close.isNotNull(),
                  F.greatest(high - low, F.abs(high - prev_close), F.abs(low - prev_close)))


def safe_div(num: Column, den: Column) -> Column:
    return F.try_divide(num, den)


def with_true_range(numbered: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``prev_close``, ``true_range`` and ``_tr_seeded`` (the range with the
    first bar taking the second bar's value, the seed of the ATR average)."""
    halo = with_halo(numbered, before=1, after=1)
    w = block_window(keys)
    staged = halo.withColumn("prev_close", F.lag("close").over(w))
    staged = staged.withColumn("true_range", true_range(F.col("high"), F.col("low"), F.col("prev_close")))
    staged = staged.withColumn("_tr_seeded", F.coalesce(F.col("true_range"), F.lead("true_range").over(w)))
    return core_rows(staged)


def with_atr(numbered: DataFrame, keys: Sequence[str], extra: Sequence[tuple[str, Column, float]] = ()) -> DataFrame:
    """Add ``true_range``, ``atr`` (14-bar average from the second bar) and ``atr_pct``.

    ``extra`` adds further exponential averages in the same scan.
    """
    df = with_true_range(numbered, keys)
    df = ema(df, keys, [("atr", F.coalesce(F.col("_tr_seeded"), F.lit(0.0)), ATR_SPAN), *extra])
    df = df.withColumn("atr", F.when(F.col("rn") > 0, F.col("atr")))
    return df.withColumn("atr_pct", F.col("atr") / (F.abs(F.col("close")) + F.lit(1e-8)) * 100).drop("_tr_seeded")


def taker_ratio(series_volume: Column) -> Column:
    """Share of volume bought by takers, clipped to [0, 1].

    0.5 when the taker volume is unknown or the series traded nothing.
    """
    raw = F.col("taker_buy_volume") / (F.col("volume") + F.lit(1e-8))
    clipped = F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0))
    return F.when(F.col("taker_buy_volume").isNull() | ~(series_volume > 0), F.lit(0.5)).otherwise(clipped)


def with_series_volume(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_series_volume``, the total volume of each series (one small row per series)."""
    totals = df.groupBy(*keys).agg(F.sum("volume").alias("_series_volume"))
    return df.join(totals, on=list(keys), how="inner")


def candle_features(numbered: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Labeller features: ``taker_ratio, vol_ratio, upper_wick_ratio, atr, atr_pct, overextension``.

    ``numbered`` needs ``rn`` and the columns open, high, low, close, volume,
    taker_buy_volume.
    """
    df = with_atr(numbered, keys, extra=[("_ema_close", F.col("close"), TREND_SPAN),
                                         ("_ema_volume", F.col("volume"), VOLUME_SPAN)])
    df = with_series_volume(df, keys)
    return (df.withColumn("taker_ratio", taker_ratio(F.col("_series_volume")))
            .withColumn("vol_ratio", F.log1p(F.col("volume") / (F.col("_ema_volume") + F.lit(1e-5))))
            .withColumn("upper_wick_ratio",
                        safe_div(F.col("high") - F.greatest("open", "close"), F.col("high") - F.col("low") + F.lit(1e-5)))
            .withColumn("overextension", safe_div(F.col("close") - F.col("_ema_close"), F.col("atr") + F.lit(1e-5)))
            .drop("_series_volume", "_ema_close", "_ema_volume"))


def closing_averages(numbered: DataFrame, keys: Sequence[str], spans: Sequence[int] = (14, 50, 200)) -> DataFrame:
    """``ema_<span>`` of the close for each span, recursive from the first bar."""
    return ema(numbered, keys, [(f"ema_{s}", F.col("close"), s) for s in spans])


def regime_features(window_rows: DataFrame, group: Sequence[str], pos: str = "pos", length: str = "n_bars",
                    extra: Sequence[Column] = ()) -> DataFrame:
    """Eight regime features at the last bar of each window, averages restarted in the window.

    ``window_rows`` holds one row per (group, pos) with ``pos`` 0..L-1, ``L`` in
    column ``length`` and the bar columns open, high, low, close, volume,
    taker_buy_volume, plus ``prev_close_in`` (the previous close inside the
    window, the bar's own close at pos 0).  An average restarted at pos 0 with
    ``y_0 = x_0`` equals ``sum_i w_i x_i`` with ``w_0 = r^(L-1)`` and
    ``w_i = a*r^(L-1-i)``, so every feature is a single grouped aggregate.
    Spans other than the ATR's are capped at the window length.  ``extra`` holds
    further named aggregates of the windows to compute in the same pass.
    """
    L = F.col(length)
    last = L - 1

    def weight(span: Column) -> Column:
        a = F.lit(2.0) / (span + F.lit(1.0))
        r = F.lit(1.0) - a
        age = (last - F.col(pos)).cast("double")
        return F.when(F.col(pos) == 0, F.pow(r, age)).otherwise(a * F.pow(r, age))

    tr = F.greatest(F.col("high") - F.col("low"), F.abs(F.col("high") - F.col("prev_close_in")),
                    F.abs(F.col("low") - F.col("prev_close_in")))

    def cap(span: int) -> Column:
        return F.least(F.lit(float(span)), L.cast("double"))

    at_last = F.col(pos) == last
    j60 = F.greatest(F.lit(0), L - 60)
    j240 = F.greatest(F.lit(0), L - 240)
    agg = window_rows.groupBy(*group).agg(
        F.max(L).alias(length),
        F.sum(tr * weight(F.lit(float(ATR_SPAN)))).alias("_atr"),
        F.sum(F.col("close") * weight(cap(TREND_SPAN))).alias("_ema_short"),
        F.sum(F.col("close") * weight(cap(MACRO_SPAN))).alias("_ema_macro"),
        F.sum(F.col("volume") * weight(cap(VOLUME_SPAN))).alias("_ema_vol"),
        *[F.max(F.when(at_last, F.col(f))).alias(f"_last_{f}")
          for f in ("close", "open", "high", "low", "volume", "taker_buy_volume")],
        F.max(F.when(F.col(pos) == j60, F.col("close"))).alias("_c60"),
        F.max(F.when(F.col(pos) == j240, F.col("close"))).alias("_c240"),
        F.struct(F.lit(0).alias("_none"), *extra).alias("_extra"),
    )
    c = F.col("_last_close")
    o, h, lo, v = F.col("_last_open"), F.col("_last_high"), F.col("_last_low"), F.col("_last_volume")
    taker = F.col("_last_taker_buy_volume")
    eps = F.lit(1e-8)
    return agg.select(
        *group, F.col(length).cast("long").alias(length),
        (F.col("_atr") / (c + eps)).alias("atr_pct"),
        ((c - F.col("_ema_short")) / (F.col("_atr") + eps)).alias("overextension_short"),
        ((c - F.col("_ema_macro")) / (F.col("_atr") + eps)).alias("overextension_macro"),
        ((c - F.col("_c60")) / (F.col("_c60") + eps)).alias("ret_60m"),
        ((c - F.col("_c240")) / (F.col("_c240") + eps)).alias("ret_240m"),
        F.log1p(v / (F.col("_ema_vol") + eps)).alias("vol_ratio"),
        F.when(taker.isNull(), F.lit(0.5)).otherwise(
            F.least(F.greatest(taker / (v + eps), F.lit(0.0)), F.lit(1.0))).alias("taker_ratio"),
        F.least(F.greatest((F.least(o, c) - lo) / (h - lo + eps), F.lit(0.0)), F.lit(1.0)).alias("lower_wick_ratio"),
        "_extra.*",
    ).drop("_none")


__all__ = ["ema_alpha", "true_range", "with_atr", "candle_features", "closing_averages", "regime_features",
           "taker_ratio", "with_series_volume"]
