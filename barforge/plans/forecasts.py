"""Forecast jobs: contexts, scaling, candles rebuilt from model draws, ensembles, summaries and audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.functions.calendar import add_minutes, timeframe_minutes
from barforge.operators import forecast as fc
from barforge.operators.indicators import regime_features
from barforge.operators.scaling import CHANNELS, hard_clip, logreturn_scale, robust_scale, soft_clip, soft_unclip, zscore
from barforge.plans.features import numbered_bars
from barforge.session import materialize
from barforge.sources.requests import parse_requests, request_verdicts, unnest_candles
from barforge.sources.tables import read_table

QUANTILES = (("p10", 0.1), ("p50", 0.5), ("p90", 0.9))
BULLISH_QUANTILE = 0.6
COVERAGE_BAND = (0.1, 0.9)
CONTEXT_BARS = 400


def _jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_jobs")


def unnest_candle_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per candle of every request body, with a resolved time and default taker volume."""
    return unnest_candles(parse_requests(read_table(spark, data_dir, "candle_requests")))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict per request: valid, or the first rule it breaks."""
    return request_verdicts(parse_requests(read_table(spark, data_dir, "candle_requests")))


def future_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar times of each forecast step: the context end plus whole bar sizes."""
    return future_steps(_jobs(spark, data_dir))


def future_steps(jobs: DataFrame) -> DataFrame:
    steps = jobs.select("forecast_id", "context_end", timeframe_minutes(F.col("timeframe")).alias("_min"),
                        F.explode(F.sequence(F.lit(0), F.col("pred_len") - 1)).alias("step"))
    return steps.select("forecast_id", F.col("step").cast("int"),
                        add_minutes(F.col("context_end"), (F.col("step") + 1) * F.col("_min")).alias("ts"))


def _backtests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _jobs(spark, data_dir).where(F.col("request_id").isNull())


def gather_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Context bars and the actual following bars of every backtest forecast."""
    jobs = _backtests(spark, data_dir)
    bars = numbered_bars(spark, data_dir)
    cols = ["ts", "open", "high", "low", "close", "volume", "amount"]
    ctx = fc.backtest_contexts(jobs, bars, cols).select("forecast_id", F.lit("context").alias("part"), "pos", *cols)
    fut = fc.future_bars(jobs, bars, cols).select("forecast_id", F.lit("future").alias("part"), "pos", *cols)
    return ctx.unionByName(fut)


def context_asof(spark: SparkSession, data_dir: str, n_bars: int = CONTEXT_BARS) -> DataFrame:
    """For each job, the ``n_bars`` bars of its symbol ending at the last bar at or before its creation."""
    jobs = _jobs(spark, data_dir).select("forecast_id", "symbol", F.col("created_at").alias("context_end"),
                                         F.lit(n_bars).alias("context_len"))
    ctx = fc.backtest_contexts(jobs, numbered_bars(spark, data_dir), ["symbol", "ts", "close"])
    return ctx.select("forecast_id", (F.col("n_bars") - 1 - F.col("pos")).cast("int").alias("back"),
                      "symbol", "ts", "close")


def all_contexts(spark: SparkSession, data_dir: str, jobs: DataFrame | None = None, bars: DataFrame | None = None) -> DataFrame:
    """Contexts of every job: backtests from the bar table, request jobs from their request's candles."""
    bars = bars if bars is not None else numbered_bars(spark, data_dir)
    jobs = jobs if jobs is not None else _jobs(spark, data_dir)
    cols = ["ts", "open", "high", "low", "close", "volume", "amount", "taker_buy_volume"]
    back = fc.backtest_contexts(jobs.where(F.col("request_id").isNull()), bars, cols)
    candles = unnest_candle_requests(spark, data_dir)
    req = fc.request_contexts(jobs.where(F.col("request_id").isNotNull()), candles)
    return back.select("forecast_id", "pos", "n_bars", *cols).unionByName(req.select("forecast_id", "pos", "n_bars", *cols))


def _backtest_context_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    jobs = _backtests(spark, data_dir)
    cols = ["ts", "open", "high", "low", "close", "volume", "amount", "taker_buy_volume"]
    return fc.backtest_contexts(jobs, numbered_bars(spark, data_dir), cols)


def scale_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest contexts z-scored per channel, with close and volume statistics."""
    ctx = _backtest_context_rows(spark, data_dir)
    out = zscore(ctx, ["forecast_id"], CHANNELS, keep_stats=("close", "volume"))
    return out.select("forecast_id", "pos", *[f"z_{c}" for c in CHANNELS], "mean_close", "std_close",
                      "mean_volume", "std_volume")


def scale_logreturn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest contexts scaled by standardised, soft-clipped log returns."""
    ctx = fc.context_returns(_backtest_context_rows(spark, data_dir))
    out = logreturn_scale(ctx, ["forecast_id"], CHANNELS, keep_stats=("close", "volume"))
    return out.select("forecast_id", "pos", *[f"y_{c}" for c in CHANNELS], "ret_mean_close", "ret_std_close",
                      "ret_mean_volume", "ret_std_volume")


def scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest contexts scaled by median and MAD, soft-clipped."""
    out = robust_scale(_backtest_context_rows(spark, data_dir), ["forecast_id"], CHANNELS, keep_stats=("close",))
    return out.select("forecast_id", "pos", *[f"y_{c}" for c in CHANNELS], "median_close", "mad_close")


def clip_scaled(spark: SparkSession, data_dir: str, clip: float = 5.0) -> DataFrame:
    """Soft clip, hard clip and inverse soft clip of each distinct draw's scaled close."""
    draws = fc.distinct_draws(read_table(spark, data_dir, "forecast_draws"))
    z = F.col("z_close").cast("double")
    return draws.select("forecast_id", "sample_id", "step", soft_clip(z, clip).alias("soft"),
                        hard_clip(z, clip).alias("hard"), soft_unclip(z, clip).alias("unsoft"))


def regime_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight regime features at the last bar of each backtest context, averages restarted in the context."""
    return _regimes(_backtest_context_rows(spark, data_dir))


def _regimes(contexts: DataFrame) -> DataFrame:
    w = Window.partitionBy("forecast_id").orderBy("pos")
    rows = contexts.select("forecast_id", "pos", "n_bars", "open", "high", "low", "close", "volume", "taker_buy_volume",
                           F.coalesce(F.lag("close").over(w), F.col("close")).alias("prev_close_in"))
    return regime_features(rows, ["forecast_id"])


class ForecastTables:
    """Shared intermediate tables of the forecast queries for one data folder, whose numbered ``bars`` are read if not given."""

    def __init__(self, spark: SparkSession, data_dir: str, bars: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.jobs = _jobs(spark, data_dir)
        self.contexts = materialize(all_contexts(spark, data_dir, self.jobs, bars))
        self.stats = materialize(fc.context_stats(self.contexts))
        self.draws = fc.distinct_draws(read_table(spark, data_dir, "forecast_draws"))

    def draws_for(self, scaling: str, aggregation: tuple[str, ...] | None = None) -> DataFrame:
        jobs = self.jobs.where(F.col("scaling") == scaling)
        if aggregation:
            jobs = jobs.where(F.col("aggregation").isin(*aggregation))
        return self.draws.join(jobs.select("forecast_id"), on="forecast_id", how="left_semi")

    def sample_paths(self, aggregation: tuple[str, ...] | None = None) -> DataFrame:
        """Rebuilt candles per (forecast, sample, step) of log-return and robust jobs."""
        lr = fc.unscale_logreturn(self.draws_for("logreturn", aggregation), self.stats)
        rb = fc.unscale_robust(self.draws_for("robust", aggregation), self.stats)
        return lr.unionByName(rb)

    def zscore_paths(self, aggregation: tuple[str, ...] | None = None) -> DataFrame:
        return fc.unscale_zscore_mean(self.draws_for("zscore", aggregation), self.stats)

    def center(self) -> DataFrame:
        aggs = ("mean", "median")
        paths = self.sample_paths(aggs)
        jobs = self.jobs.select("forecast_id", "aggregation")
        means = fc.reduce_samples(paths.join(jobs.where(F.col("aggregation") == "mean"), "forecast_id", "left_semi"),
                                  "mean")
        medians = fc.reduce_samples(paths.join(jobs.where(F.col("aggregation") == "median"), "forecast_id",
                                               "left_semi"), "median")
        return means.unionByName(medians).unionByName(self.zscore_paths(aggs))

    def quantiles(self) -> DataFrame:
        return fc.quantile_paths(self.sample_paths(("quantiles",)), QUANTILES)

    def regime_aligned(self) -> DataFrame:
        paths = self.sample_paths(("regime_aligned",))
        regime = _regimes(self.contexts).select(
            "forecast_id", ((F.col("ret_240m") > 0.05) | (F.col("overextension_macro") > -0.2)).alias("bullish"))
        agg = paths.groupBy("forecast_id", "step").agg(
            *[F.avg(c).alias(f"_mean_{c}") for c in CHANNELS],
            *[F.percentile(c, BULLISH_QUANTILE).alias(f"_q_{c}") for c in CHANNELS])
        out = agg.join(regime, on="forecast_id", how="inner")
        return out.select("forecast_id", "step", "bullish", *[
            F.when(F.col("bullish"), F.col(f"_q_{c}")).otherwise(F.col(f"_mean_{c}")).alias(c) for c in CHANNELS])

    def final_paths(self) -> DataFrame:
        p50 = self.quantiles().where(F.col("quantile") == "p50").drop("quantile")
        return materialize(self.center().unionByName(self.regime_aligned().drop("bullish")).unionByName(p50))

    def latest_close(self) -> DataFrame:
        return self.stats.select("forecast_id", F.col("last.close").alias("latest_close"))

    def summary(self, paths: DataFrame | None = None) -> DataFrame:
        paths = paths if paths is not None else self.final_paths()
        ends = paths.groupBy("forecast_id").agg(F.min_by("open", "step").alias("first_open"),
                                                F.max_by("close", "step").alias("forecasted_close"))
        out = ends.join(self.latest_close(), on="forecast_id", how="inner")
        gap = F.try_divide(F.col("first_open") - F.col("latest_close"), F.col("latest_close")) * 100
        change = F.try_divide(F.col("forecasted_close") - F.col("latest_close"), F.col("latest_close")) * 100
        out = out.select("forecast_id", "latest_close", "first_open", "forecasted_close",
                         gap.alias("gap_pct"), change.alias("variance_pct"))
        trend = (F.when(F.col("variance_pct") > 0.5, F.lit("BULLISH")).when(F.col("variance_pct") < -0.5, F.lit("BEARISH"))
                 .otherwise(F.lit("NEUTRAL")))
        return out.withColumn("trend_direction", trend)


def unscale_logreturn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candles rebuilt from log-return draws: continuous opens, valid highs and lows."""
    t = ForecastTables(spark, data_dir)
    return fc.unscale_logreturn(t.draws_for("logreturn"), t.stats)


def unscale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candles rebuilt from robust-scaled draws with repaired geometry."""
    t = ForecastTables(spark, data_dir)
    return fc.unscale_robust(t.draws_for("robust"), t.stats)


def unscale_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base-model forecasts: samples averaged, then mapped back by the context mean and deviation."""
    return ForecastTables(spark, data_dir).zscore_paths()


def ensemble_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """One path per mean/median job: the per-step mean or median of its sample paths."""
    t = ForecastTables(spark, data_dir)
    out = t.center().join(future_steps(t.jobs), on=["forecast_id", "step"], how="left")
    return out.select("forecast_id", "step", "ts", *CHANNELS)


def ensemble_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """p10 / p50 / p90 bands per step of quantile jobs."""
    return ForecastTables(spark, data_dir).quantiles()


def ensemble_regime_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """60th percentile per step in bullish regimes, the mean otherwise."""
    return ForecastTables(spark, data_dir).regime_aligned()


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap of the first forecast open and change of the final close against the last real close."""
    return ForecastTables(spark, data_dir).summary()


def _nest(t: ForecastTables) -> DataFrame:
    paths = t.final_paths()
    summary = t.summary(paths)
    steps = paths.join(future_steps(t.jobs), on=["forecast_id", "step"], how="inner")
    candle = F.struct(
        F.col("step"),
        F.unix_millis("ts").alias("openTime"),
        F.concat(F.date_format("ts", "yyyy-MM-dd HH:mm:ss"), F.lit("+00:00")).alias("datetime"),
        *[F.bround(c, 8).alias(c) for c in ("open", "high", "low", "close")],
        F.bround("volume", 2).alias("volume"))
    nested = steps.groupBy("forecast_id").agg(F.array_sort(F.collect_list(candle)).alias("_c"))
    nested = nested.select("forecast_id", F.transform("_c", lambda c: F.struct(
        c["openTime"].alias("openTime"), c["datetime"].alias("datetime"), c["open"].alias("open"),
        c["high"].alias("high"), c["low"].alias("low"), c["close"].alias("close"),
        c["volume"].alias("volume"))).alias("forecasted_candles"))
    jobs = t.jobs.where(F.col("request_id").isNotNull()).select("forecast_id", "request_id", "symbol", "timeframe",
                                                               "created_at")
    out = jobs.join(summary, on="forecast_id", how="inner").join(nested, on="forecast_id", how="left")
    variance = F.bround("variance_pct", 2)
    return out.select(
        "request_id", "forecast_id", "symbol", "timeframe", "created_at", "latest_close", "forecasted_close",
        variance.alias("variance_pct"),
        F.format_string("%+.2f%%", variance).alias("variance_display"),
        "trend_direction", F.bround("gap_pct", 2).alias("gap_pct"), "forecasted_candles")


NEST_COLUMNS = ["request_id", "forecast_id", "symbol", "timeframe", "latest_close", "forecasted_close", "variance_pct",
                "variance_display", "trend_direction", "gap_pct", "forecasted_candles"]


def nest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One response record per answered request with rounded fields and the ordered forecast candles."""
    return _nest(ForecastTables(spark, data_dir)).select(*NEST_COLUMNS)


def serve_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast service over the request log: validate, pick the answering job, emit its response."""
    t = ForecastTables(spark, data_dir)
    verdicts = request_verdicts(parse_requests(read_table(spark, data_dir, "candle_requests"))).where(
        F.col("endpoint") == "/api/v1/forecast/timeseries")
    jobs = t.jobs.where(F.col("request_id").isNotNull()).select("request_id", "forecast_id", "created_at")
    answering = jobs.groupBy("request_id").agg(
        F.min_by("forecast_id", F.struct(-F.unix_micros("created_at"), F.col("forecast_id"))).alias("forecast_id"))
    responses = _nest(t).drop("created_at", "request_id")
    out = verdicts.select("request_id", "valid", "reason").join(answering, on="request_id", how="left")
    status = (F.when(~F.col("valid"), F.col("reason")).when(F.col("forecast_id").isNull(), F.lit("no_forecast"))
              .otherwise(F.lit("ok")))
    out = out.withColumn("status", status).withColumn(
        "forecast_id", F.when(F.col("status") == "ok", F.col("forecast_id")))
    out = out.join(responses, on="forecast_id", how="left")
    return materialize(out.select("request_id", "status", "forecast_id", *NEST_COLUMNS[2:]))


def _backtest_pairs(t: ForecastTables) -> DataFrame:
    """Final path of each backtest beside the real bars (``a_`` columns), for jobs whose bars all came."""
    backtests = t.jobs.where(F.col("request_id").isNull())
    actual = fc.future_bars(backtests, numbered_bars(t.spark, t.data_dir), ["open", "high", "low", "close"])
    complete = (actual.groupBy("forecast_id").agg(F.count(F.lit(1)).alias("_n"))
                .join(backtests.select("forecast_id", "pred_len"), "forecast_id")
                .where(F.col("_n") == F.col("pred_len")).select("forecast_id"))
    paths = t.final_paths().join(complete, "forecast_id", "left_semi")
    act = actual.select("forecast_id", F.col("pos").alias("step"),
                        *[F.col(c).alias(f"a_{c}") for c in ("open", "high", "low", "close")])
    return paths.join(act, on=["forecast_id", "step"], how="inner")


def compare_models(pairs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Error and direction per model, scaling and aggregation, beside a forecast that repeats the last close.

    ``pairs`` has ``forecast_id, step, close, a_close``; ``jobs`` has
    ``forecast_id, latest_close`` and the three settings.  Each job counts once
    whatever its length; jobs whose last close is 0 are left out.
    """
    last = F.col("latest_close")
    rows = pairs.join(jobs.where("latest_close <> 0"), "forecast_id")
    settings = ["model", "scaling", "aggregation"]
    per_job = rows.groupBy("forecast_id", *settings).agg(
        F.avg(F.abs(F.col("close") - F.col("a_close")) / last * 100).alias("error_pct"),
        F.avg(F.abs(last - F.col("a_close")) / last * 100).alias("naive_pct"),
        F.max_by(F.signum(F.col("close") - last) == F.signum(F.col("a_close") - last), "step").alias("right"))
    return per_job.groupBy(*settings).agg(
        F.count(F.lit(1)).alias("jobs"), F.avg("error_pct").alias("mean_error_pct"), F.avg("naive_pct").alias("mean_naive_pct"),
        (F.avg((F.col("error_pct") < F.col("naive_pct")).cast("int")) * 100).alias("wins_pct"),
        (F.avg(F.col("right").cast("int")) * 100).alias("direction_pct"))


def compare_forecast_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest comparison of all forecast models and settings against the real bars."""
    t = ForecastTables(spark, data_dir)
    jobs = t.jobs.select("forecast_id", "model", "scaling", "aggregation").join(t.latest_close(), "forecast_id")
    return compare_models(_backtest_pairs(t), jobs)


def band_coverage(bands: DataFrame, actual: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per model, scaling and step: how often the real close lies inside, under or over the forecast band, and the band's width.

    ``bands`` has ``forecast_id, step, low, high``; ``actual`` has ``forecast_id, step, close``; ``jobs`` has
    ``forecast_id, latest_close`` and the two settings.  Steps without a real bar don't count, nor do jobs whose last
    close isn't above 0.
    """
    rows = bands.join(actual, ["forecast_id", "step"]).join(jobs.where("latest_close > 0"), "forecast_id")

    def percent(holds: Column) -> Column:
        return F.count_if(holds) / F.count(F.lit(1)) * 100

    return rows.groupBy("model", "scaling", "step").agg(
        F.count(F.lit(1)).alias("jobs"), percent(F.col("close").between(F.col("low"), F.col("high"))).alias("inside_pct"),
        percent(F.col("close") < F.col("low")).alias("below_pct"), percent(F.col("close") > F.col("high")).alias("above_pct"),
        F.avg((F.col("high") - F.col("low")) / F.col("latest_close") * 100).alias("width_pct"))


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration of sampled backtests: does the real close fall inside the band from the 10 % to the 90 % quantile as often as it should."""
    t = ForecastTables(spark, data_dir)
    backtests = t.jobs.where(F.col("request_id").isNull())
    band = F.percentile("close", F.array(*[F.lit(q) for q in COVERAGE_BAND])).alias("_band")
    bands = t.sample_paths().join(backtests.select("forecast_id"), "forecast_id", "left_semi").groupBy("forecast_id", "step").agg(band)
    actual = fc.future_bars(backtests, numbered_bars(spark, data_dir), ["close"]).withColumnRenamed("pos", "step")
    return band_coverage(bands.select("forecast_id", "step", F.col("_band")[0].alias("low"), F.col("_band")[1].alias("high")), actual,
                         backtests.select("forecast_id", "model", "scaling").join(t.latest_close(), "forecast_id"))


def forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest accuracy over open, high, low and close against the bars that followed, plus an overall row."""
    pairs = _backtest_pairs(ForecastTables(spark, data_dir))
    diffs = F.explode(F.array(*[F.struct((F.col(c) - F.col(f"a_{c}")).alias("d"), F.col(f"a_{c}").alias("a"))
                                for c in ("open", "high", "low", "close")]))
    cells = pairs.select("forecast_id", "step", diffs.alias("e"))
    per_job = cells.groupBy("forecast_id").agg(
        F.count_distinct("step").cast("int").alias("steps"),
        F.avg(F.col("e.d") * F.col("e.d")).alias("mse"),
        F.max(F.abs("e.d")).alias("max_abs_err"),
        F.max(F.abs("e.d") / (F.abs("e.a") + F.lit(1e-9))).alias("max_rel_err"))
    per_job = materialize(per_job)
    total = per_job.agg(F.lit(None).cast("long").alias("forecast_id"), F.sum("steps").cast("int").alias("steps"),
                        F.avg("mse").alias("mse"), F.max("max_abs_err").alias("max_abs_err"),
                        F.max("max_rel_err").alias("max_rel_err"))
    return per_job.unionByName(total)


def audit_candles(spark: SparkSession, data_dir: str, tol: float = 1e-7) -> DataFrame:
    """Geometry, open continuity and first gap of each job's final candles."""
    t = ForecastTables(spark, data_dir)
    paths = t.final_paths()
    w = Window.partitionBy("forecast_id").orderBy("step")
    staged = paths.select("*", F.lag("close").over(w).alias("_prev_close"))
    per = staged.groupBy("forecast_id").agg(
        F.count(F.lit(1)).cast("int").alias("steps"),
        F.count_if(F.col("high") < F.greatest("open", "close") - tol).cast("int").alias("bad_high"),
        F.count_if(F.col("low") > F.least("open", "close") + tol).cast("int").alias("bad_low"),
        F.count_if(F.col("_prev_close").isNotNull() & (F.abs(F.col("open") - F.col("_prev_close")) > tol))
        .cast("int").alias("bad_open"),
        F.min_by("open", "step").alias("_open0"))
    out = per.join(t.latest_close(), on="forecast_id", how="inner")
    gap = F.abs(F.try_divide("_open0", "latest_close") - 1) * 100
    out = out.withColumn("first_gap_pct", gap)
    passed = (F.col("bad_high") == 0) & (F.col("bad_low") == 0) & (F.col("bad_open") == 0) & F.coalesce(F.col("first_gap_pct") < 1, F.lit(False))
    return out.select("forecast_id", "steps", "bad_high", "bad_low", "bad_open", "first_gap_pct", passed.alias("passed"))
