"""Per-bar feature, flag, label and split jobs over the typed bar table.

All series work runs on numbered bars (``rn`` and ``n`` per symbol, see
:mod:`barforge.operators.series`), so long symbols are split into blocks
instead of being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions.calendar import calendar_columns
from barforge.operators.indicators import candle_features, closing_averages, with_atr
from barforge.operators.labels import label_reversals as apply_labels
from barforge.operators.labels import label_reversals_atr as apply_atr_labels
from barforge.operators.labels import with_peaks
from barforge.operators.segments import price_jump, run_lengths, split_on_breaks, with_previous_close
from barforge.operators.series import block_window, core_rows, number_rows, with_halo
from barforge.operators.windows import chunk_rows, split_by_fractions
from barforge.plans.bars import candle_bars
from barforge.session import materialize

SYMBOL = ["symbol"]
TRAIN_FRACTION = 0.7
VAL_FRACTION = 0.15
HOLDOUT_TRAIN = 0.8


def numbered_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bars with ``rn`` and ``n`` per symbol, written to the checkpoint folder, as jobs read them several times."""
    return materialize(number_rows(materialize(candle_bars(spark, data_dir)), SYMBOL, ["ts"]))


def flag_price_jumps(spark: SparkSession, data_dir: str, threshold: float = 0.10) -> DataFrame:
    """Bars whose open jumps more than ``threshold`` away from the previous close."""
    df = with_previous_close(numbered_bars(spark, data_dir), SYMBOL)
    return df.select("symbol", "ts", "prev_close", price_jump(threshold).alias("jump"))


def flag_illiquid_runs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Bars that are the k-th or later of a run of bars with no traded volume."""
    df = run_lengths(with_previous_close(numbered_bars(spark, data_dir), SYMBOL), SYMBOL, idle=True, stagnant=False)
    return df.select("symbol", "ts", F.col("idle_run_len").alias("run_len"),
                     (F.col("idle_run_len") >= k).alias("illiquid"))


def flag_stagnant_runs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Bars deep inside a run of exactly equal closes (a run's first bar never counts)."""
    df = run_lengths(with_previous_close(numbered_bars(spark, data_dir), SYMBOL), SYMBOL, idle=False, stagnant=True)
    return df.select("symbol", "ts", F.col("flat_run_len").alias("run_len"),
                     (F.col("flat_run_len") >= max(k, 2)).alias("stagnant"))


def split_segments(spark: SparkSession, data_dir: str, price_jump_threshold: float = 0.10,
                   illiquid_threshold: int = 10, stagnant_threshold: int = 10,
                   min_segment_len: int = 512) -> DataFrame:
    """Cut each symbol at jumps, idle runs and flat runs; keep segments of at least ``min_segment_len`` bars."""
    df = split_on_breaks(numbered_bars(spark, data_dir), SYMBOL, price_jump_threshold, illiquid_threshold,
                         stagnant_threshold, min_segment_len)
    return df.select("symbol", "ts", "segment_id", F.col("segment_len").cast("long"))


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponential averages of the close at spans 14, 50 and 200, recursive from each symbol's first bar."""
    return closing_averages(numbered_bars(spark, data_dir), SYMBOL).select(
        "symbol", "ts", "ema_14", "ema_50", "ema_200")


def atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """True range, its 14-bar exponential average and that average in percent of the close."""
    return with_atr(numbered_bars(spark, data_dir), SYMBOL).select("symbol", "ts", "true_range", "atr", "atr_pct")


def candle_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reversal-labeller features per bar."""
    return candle_features(numbered_bars(spark, data_dir), SYMBOL).select(
        "symbol", "ts", "taker_ratio", "vol_ratio", "upper_wick_ratio", "atr", "atr_pct", "overextension")


def local_peaks(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """Local highs over a ``k``-bar look-around with the drop and extra upside over the next ``k`` bars."""
    peaks = with_peaks(numbered_bars(spark, data_dir), SYMBOL, k)
    return peaks.where("is_peak").select("symbol", "ts", "high", "drop_pct", "upside_pct")


def label_reversals(spark: SparkSession, data_dir: str, k: int = 12, min_drop_pct: float = 3.0,
                    max_upside_pct: float = 0.8) -> DataFrame:
    """1 at local tops followed by a drop of at least ``min_drop_pct`` percent, with the drop at every peak."""
    labelled = apply_labels(with_peaks(numbered_bars(spark, data_dir), SYMBOL, k), min_drop_pct, max_upside_pct)
    return labelled.select("symbol", "ts", "label", "future_max_drop_pct")


def label_reversals_atr(spark: SparkSession, data_dir: str, k: int = 12, k_drop: float = 1.5,
                        k_upside: float = 0.4) -> DataFrame:
    """Reversal labels with thresholds scaled by each bar's ATR percent."""
    numbered = with_atr(numbered_bars(spark, data_dir), SYMBOL).drop("_block")
    labelled = apply_atr_labels(with_peaks(numbered, SYMBOL, k), k_drop, k_upside)
    return labelled.select("symbol", "ts", "atr_pct", "label", "future_max_drop_pct")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute, hour, weekday (Monday = 0), day of month and month of each bar time (UTC)."""
    return candle_bars(spark, data_dir).select("symbol", "ts", *calendar_columns(F.col("ts")))


def latest_context(spark: SparkSession, data_dir: str, n_bars: int = 400) -> DataFrame:
    """The most recent ``n_bars`` bars of every symbol; ``back`` = 0 for the latest."""
    df = numbered_bars(spark, data_dir)
    back = F.col("n") - 1 - F.col("rn")
    return df.where(back < n_bars).select("symbol", "ts", back.cast("int").alias("back"),
                                          "open", "high", "low", "close", "volume")


def split_chronological(spark: SparkSession, data_dir: str, train: float = TRAIN_FRACTION,
                        val: float = VAL_FRACTION) -> DataFrame:
    """Train / val / test parts of each symbol by time (cut points truncate double products)."""
    df = split_by_fractions(numbered_bars(spark, data_dir), [("train", train), ("val", train + val)], "test")
    return df.select("symbol", "ts", "rn", "split")


def split_holdout(spark: SparkSession, data_dir: str, train: float = HOLDOUT_TRAIN) -> DataFrame:
    """The first ``train`` share of each symbol's bars for training, the rest as holdout."""
    df = split_by_fractions(numbered_bars(spark, data_dir), [("train", train)], "test")
    return df.select("symbol", "ts", "rn", "split")


def chunk_windows(spark: SparkSession, data_dir: str, length: int = 64, step: int = 48) -> DataFrame:
    """Full windows of ``length`` bars starting every ``step`` bars; the short tail is dropped."""
    df = chunk_rows(numbered_bars(spark, data_dir), length, step)
    return df.select("symbol", "window_start", "pos", "ts", "close")


def find_breakouts(spark: SparkSession, data_dir: str, lookback: int = 512, horizon: int = 15,
                   stride: int = 5, min_rise: float = 0.015, tail: int = 60,
                   train: float = HOLDOUT_TRAIN) -> DataFrame:
    """Window starts whose window ends just before a fast rise, in each symbol's training part.

    For anchor rows ``i = lookback, lookback + stride, ...`` below ``floor(n*train) - tail``,
    a breakout is a rise of more than ``min_rise`` from row ``i`` to row ``i + horizon``;
    the window starts at ``i - lookback + 1``.
    """
    return breakout_starts(numbered_bars(spark, data_dir), lookback, horizon, stride, min_rise, tail, train)


def breakout_starts(numbered: DataFrame, lookback: int = 512, horizon: int = 15, stride: int = 5, min_rise: float = 0.015,
                    tail: int = 60, train: float = HOLDOUT_TRAIN) -> DataFrame:
    """As :func:`find_breakouts`, over numbered bars."""
    halo = with_halo(numbered, before=lookback - 1, after=horizon)
    w = block_window(SYMBOL)
    staged = halo.select("*", F.lead("close", horizon).over(w).alias("_future"),
                         F.lag("ts", lookback - 1).over(w).alias("start_ts"))
    staged = core_rows(staged)
    m = F.floor(F.col("n").cast("double") * F.lit(train))
    rise = (F.col("_future") - F.col("close")) / (F.col("close") + F.lit(1e-8))
    anchor = ((F.col("rn") >= lookback) & ((F.col("rn") - lookback) % stride == 0)
              & (F.col("rn") < m - tail))
    return staged.where(anchor & (rise > min_rise)).select(
        "symbol", (F.col("rn") - (lookback - 1)).cast("long").alias("start_rn"), "start_ts",
        F.col("ts").alias("anchor_ts"))
