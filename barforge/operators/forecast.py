"""Forecast contexts, rebuilding candles from scaled model draws, and ensemble reduction.

A forecast job names a symbol and a context end.  Its context is the last
``context_len`` bars at or before that time (or the last candles of the
request it answered); the model's draws are scaled values per (sample, step)
that are mapped back to prices with statistics of the context.

The as-of lookup merges bars and probe times per day bucket of a series and
carries the last bar's number between buckets, so its cost is bars plus
probes, and no series is ever scanned in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.operators.scaling import CHANNELS, EPS, MAD_SCALE, ZSCORE_EPS, log_returns, soft_unclip
from barforge.operators.series import DAY_MS
from barforge.operators.windows import bars_in_windows

BAR_FIELDS = ("open", "high", "low", "close", "volume", "amount", "taker_buy_volume")
PRICE_CHANNELS = ("open", "high", "low", "close")
FIRST_OPEN_LIMIT = 0.05


def _bucket(ts: Column, bucket_ms: int = DAY_MS) -> Column:
    return F.floor(F.unix_millis(ts) / F.lit(bucket_ms)).cast("long")


def bars_up_to(numbered: DataFrame, probes: DataFrame, probe_time: str, keys: Sequence[str] = ("symbol",),
               bucket_ms: int = DAY_MS) -> DataFrame:
    """Add ``bars_upto``: how many bars of the probe's series have ``ts <= probe_time`` (0 without a time).

    Bars and the different probe times of a series' bucket are merged in one
    pass by time, which carries the last bar's number forward; buckets pass
    theirs on over the small bucket table.  Many probes of one time are looked
    up once, and only buckets that hold a probe are sorted.
    """
    keys = list(keys)
    asked = (probes.where(F.col(probe_time).isNotNull()).select(*keys, F.col(probe_time).alias("ts")).distinct()
             .withColumns({"rn": F.lit(None).cast("long"), "_b": _bucket(F.col("ts"), bucket_ms)}))
    bars = numbered.select(*keys, "ts", "rn", _bucket(F.col("ts"), bucket_ms).alias("_b"))
    wanted = asked.select(*keys, "_b").distinct()
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carries = (bars.select(*keys, "_b", "rn").unionByName(asked.select(*keys, "_b", "rn"))
               .groupBy(*keys, "_b").agg(F.max("rn").alias("_last"))
               .select(*keys, "_b", F.max("_last").over(earlier).alias("_carry")))
    # The default frame reaches to the last row of the same time, so a bar at the probe's own time counts.
    by_time = Window.partitionBy(*keys, "_b").orderBy("ts")
    merged = (bars.join(wanted, on=[*keys, "_b"], how="left_semi").unionByName(asked)
              .withColumn("_seen", F.max("rn").over(by_time)).where(F.col("rn").isNull())
              .join(carries, on=[*keys, "_b"], how="inner"))
    found = merged.select(*keys, F.col("ts").alias(probe_time),
                          (F.coalesce("_seen", "_carry", F.lit(-1)) + 1).cast("long").alias("bars_upto"))
    return probes.join(found, on=[*keys, probe_time], how="left").fillna(0, ["bars_upto"])


def _bar_columns(numbered: DataFrame, columns: Sequence[str]) -> DataFrame:
    return numbered.select(*dict.fromkeys(["symbol", "rn", *columns]))


def backtest_contexts(jobs: DataFrame, numbered: DataFrame, columns: Sequence[str] = ("ts",) + BAR_FIELDS) -> DataFrame:
    """Context bars of jobs: the last ``context_len`` bars with ``ts <= context_end``; ``pos`` 0 is the oldest."""
    probed = bars_up_to(numbered, jobs.select("forecast_id", "symbol", "context_end", "context_len"),
                        "context_end")
    start = F.greatest(F.col("bars_upto") - F.col("context_len"), F.lit(0))
    rows = bars_in_windows(probed.select("forecast_id", "symbol", start.alias("first_rn"),
                                         (F.col("bars_upto") - start).alias("n_bars")),
                           _bar_columns(numbered, columns), F.col("first_rn"), F.col("n_bars"))
    return rows.select("forecast_id", F.col("pos").cast("int"), "n_bars", *columns)


def future_bars(jobs: DataFrame, numbered: DataFrame, columns: Sequence[str] = ("ts",) + BAR_FIELDS) -> DataFrame:
    """The bar after the context end and the next ``pred_len - 1`` (fewer at a series' end)."""
    probed = bars_up_to(numbered, jobs.select("forecast_id", "symbol", "context_end", "pred_len"),
                        "context_end")
    rows = bars_in_windows(probed, _bar_columns(numbered, columns), F.col("bars_upto"), F.col("pred_len"))
    return rows.select("forecast_id", F.col("pos").cast("int"), *columns)


def request_contexts(jobs: DataFrame, candles: DataFrame) -> DataFrame:
    """Context of jobs answering a request: the request's last ``context_len`` candles.

    ``amount`` is derived as ``volume * mean(o, h, l, c)``.
    """
    sizes = candles.groupBy("request_id").agg((F.max("idx") + 1).alias("_n"))
    joined = (jobs.select("forecast_id", "request_id", "context_len").join(sizes, on="request_id", how="inner")
              .join(candles, on="request_id", how="inner"))
    first = F.greatest(F.col("_n") - F.col("context_len"), F.lit(0))
    kept = joined.where(F.col("idx") >= first)
    amount = F.col("volume") * (F.col("open") + F.col("high") + F.col("low") + F.col("close")) / 4.0
    return kept.select("forecast_id", (F.col("idx") - first).cast("int").alias("pos"),
                       (F.col("_n") - first).alias("n_bars"), "ts", "open", "high", "low", "close", "volume",
                       amount.alias("amount"), "taker_buy_volume")


def context_returns(contexts: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Add ``r_<c>``: log return of each channel inside its context (0 at pos 0)."""
    w = Window.partitionBy("forecast_id").orderBy("pos")
    first = F.col("pos") == 0
    return contexts.select("*", *[log_returns(F.col(c), F.lag(c).over(w), first).alias(f"r_{c}") for c in channels])


def context_stats(contexts: DataFrame) -> DataFrame:
    """One row per job: z-score, log-return and robust statistics per channel, and the last bar."""
    with_r = context_returns(contexts)
    aggs = []
    for c in CHANNELS:
        aggs += [F.avg(c).alias(f"mean_{c}"), F.stddev_pop(c).alias(f"std_{c}"),
                 F.avg(f"r_{c}").alias(f"ret_mean_{c}"), F.stddev_pop(f"r_{c}").alias(f"ret_std_{c}"),
                 F.percentile(c, 0.5).alias(f"median_{c}")]
    last = F.max_by(F.struct(*[F.col(c).alias(c) for c in CHANNELS]), F.col("pos")).alias("last")
    stats = with_r.groupBy("forecast_id").agg(*aggs, last)
    mads = (contexts.join(stats.select("forecast_id", *[f"median_{c}" for c in CHANNELS]), on="forecast_id")
            .groupBy("forecast_id").agg(*[F.percentile(F.abs(F.col(c) - F.col(f"median_{c}")), 0.5).alias(f"mad_{c}")
                                          for c in CHANNELS]))
    return stats.join(mads, on="forecast_id", how="inner")


def distinct_draws(draws: DataFrame) -> DataFrame:
    """Draws with delivered copies removed (copies share forecast, sample and step)."""
    return draws.dropDuplicates(["forecast_id", "sample_id", "step"])


def unscale_logreturn(draws: DataFrame, stats: DataFrame, clip: float = 5.0) -> DataFrame:
    """Rebuild continuous candles from log-return draws, one row per (forecast, sample, step)."""
    d = draws.join(stats, on="forecast_id", how="inner")
    d = d.withColumns({f"r_{c}": soft_unclip(F.col(f"z_{c}").cast("double"), clip) * (F.col(f"ret_std_{c}") + F.lit(EPS))
                       + F.col(f"ret_mean_{c}") for c in CHANNELS})
    path = Window.partitionBy("forecast_id", "sample_id").orderBy("step")
    upto = path.rowsBetween(Window.unboundedPreceding, 0)
    first_r = F.first(F.least(F.greatest(F.col("r_open"), F.lit(-FIRST_OPEN_LIMIT)), F.lit(FIRST_OPEN_LIMIT))).over(
        path.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    open0 = F.greatest(F.col("last.close"), F.lit(EPS)) * F.exp(first_r)
    d = d.withColumns({"_open0": open0, "_cum_close": F.sum("r_close").over(upto),
                       **{f"_cum_{c}": F.sum(f"r_{c}").over(upto) for c in ("volume", "amount")}})
    d = d.withColumns({"close": F.col("_open0") * F.exp(F.col("_cum_close")),
                       "open": F.col("_open0") * F.exp(F.col("_cum_close") - F.col("r_close"))})
    return d.select("forecast_id", "sample_id", "step", "open",
                    (F.greatest("open", "close") * F.exp(F.abs(F.col("r_high")))).alias("high"),
                    (F.least("open", "close") * F.exp(-F.abs(F.col("r_low")))).alias("low"), "close",
                    *[(F.greatest(F.col(f"last.{c}"), F.lit(EPS)) * F.exp(F.col(f"_cum_{c}"))).alias(c)
                      for c in ("volume", "amount")])


def unscale_robust(draws: DataFrame, stats: DataFrame, clip: float = 5.0) -> DataFrame:
    """Map robust-scaled draws back by median and MAD, then repair candle geometry."""
    d = draws.join(stats, on="forecast_id", how="inner")
    d = d.withColumns({f"x_{c}": soft_unclip(F.col(f"z_{c}").cast("double"), clip)
                       * (F.lit(MAD_SCALE) * F.col(f"mad_{c}") + F.lit(EPS)) + F.col(f"median_{c}") for c in CHANNELS})
    return d.select(
        "forecast_id", "sample_id", "step", F.col("x_open").alias("open"),
        F.greatest("x_high", "x_open", "x_close").alias("high"), F.least("x_low", "x_open", "x_close").alias("low"),
        F.col("x_close").alias("close"), F.greatest("x_volume", F.lit(0.0)).alias("volume"),
        F.greatest("x_amount", F.lit(0.0)).alias("amount"))


def unscale_zscore_mean(draws: DataFrame, stats: DataFrame) -> DataFrame:
    """Average the samples per step first, then map back by the context mean and deviation."""
    avg = draws.groupBy("forecast_id", "step").agg(*[F.avg(F.col(f"z_{c}").cast("double")).alias(f"zbar_{c}")
                                                     for c in CHANNELS])
    d = avg.join(stats, on="forecast_id", how="inner")
    return d.select("forecast_id", "step", *[
        (F.col(f"zbar_{c}") * (F.col(f"std_{c}") + F.lit(ZSCORE_EPS)) + F.col(f"mean_{c}")).alias(c) for c in CHANNELS])


def reduce_samples(paths: DataFrame, how: str) -> DataFrame:
    """Per (forecast, step) and channel: ``mean``, ``median`` or a list of quantiles of the sample paths."""
    if how == "mean":
        return paths.groupBy("forecast_id", "step").agg(*[F.avg(c).alias(c) for c in CHANNELS])
    if how == "median":
        return paths.groupBy("forecast_id", "step").agg(*[F.percentile(c, 0.5).alias(c) for c in CHANNELS])
    raise ValueError(how)


def quantile_paths(paths: DataFrame, quantiles: Sequence[tuple[str, float]]) -> DataFrame:
    """Per (forecast, quantile label, step): linear-interpolated quantiles of each channel."""
    qs = F.array(*[F.lit(q) for _, q in quantiles])
    agg = paths.groupBy("forecast_id", "step").agg(*[F.percentile(c, qs).alias(c) for c in CHANNELS])
    labels = F.array(*[F.lit(label) for label, _ in quantiles])
    exploded = agg.select("forecast_id", "step", *CHANNELS, F.posexplode(labels).alias("_i", "quantile"))
    return exploded.select("forecast_id", "quantile", "step", *[F.col(c)[F.col("_i")].alias(c) for c in CHANNELS])
