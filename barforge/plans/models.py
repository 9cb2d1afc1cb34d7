"""Model jobs with Spark-trainable stand-ins: tokenizer, token model, reversal classifier,
window scoring and sampled forecast token paths.

Fitted models are tiny (a PCA basis, a transition table over at most 512
code pairs, a logistic coefficient vector); only those are brought to the
driver, never bars or windows.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.operators import models as md
from barforge.operators.labels import label_reversals as apply_labels
from barforge.operators.labels import with_peaks
from barforge.operators.metrics import roc_auc
from barforge.operators.series import BLOCK, block_window, core_rows, number_rows, with_halo
from barforge.operators.token_history import beginning_counts, next_token_probabilities
from barforge.operators.window_classifier import WINDOW, WindowClassifier, feature_table, fit_classifier, probabilities, scaled_windows
from barforge.operators.windows import md5_u64, split_by_fractions
from barforge.plans.bars import deduped_bars
from barforge.plans.features import HOLDOUT_TRAIN, TRAIN_FRACTION, VAL_FRACTION, numbered_bars
from barforge.plans.forecasts import ForecastTables, future_steps
from barforge.plans.training import labelled_windows
from barforge.session import materialize, path_exists, source_stamp, spread
from barforge.sources.tables import read_table, table_path

SEED = 42
MIN_CONTEXT = 30
REGIME_BARS = 60
LONGEST_CONTEXT = 5
TOKENIZERS = 4
REGIMES = 4
VERSIONS = 256
LATEST = (1 << 63) - 2


def _tokens(spark: SparkSession, data_dir: str):
    """Numbered bars and their tokens under a tokenizer fitted on all bars."""
    bars = numbered_bars(spark, data_dir)
    changes = materialize(md.bar_changes(bars))
    return bars, materialize(md.encode_bars(md.fit_tokenizer(changes), changes))


def fit_tokenizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the sign-bit tokenizer on all bars and return its decoder table (mean bar per token pair)."""
    _, tokens = _tokens(spark, data_dir)
    return md.codebook(tokens)


def _token_cases(tokens: DataFrame, size: float) -> DataFrame:
    """Every token with what is known before it, one row per model and head: ``model, head, context, token, train``.

    The regime of a bar is the direction of the close over the last 60 bars and whether its moves were larger than
    ``size``.  Contexts name the most telling part first.
    """
    w = block_window(["symbol"])
    past = w.rowsBetween(-REGIME_BARS, -1)
    regime = ((F.sum("d_close").over(past) > 0).cast("int") * 2 + (F.avg(F.abs("d_close")).over(past) > size).cast("int"))
    rows = core_rows(with_halo(tokens, before=REGIME_BARS, after=0).select(
        "*", *[F.lag(c, k).over(w).alias(f"{c}_{k}") for c in ("s1", "s2") for k in (1, 2)], regime.alias("regime"))).where("s1_2 is not null")
    contexts = {
        "frequencies": ((), ()), "history": (("s1_1",), ("s1", "s1_1")), "history_regime": (("s1_1", "regime"), ("s1", "s1_1", "regime")),
        "long_history": (("s1_1", "s2_1", "s1_2"), ("s1", "s1_1", "s2_1", "s1_2")),
        "long_history_regime": (("s1_1", "s2_1", "regime", "s1_2"), ("s1", "s1_1", "s2_1", "regime", "s1_2"))}
    cases = [F.struct(F.lit(name).alias("model"), F.lit(head).alias("head"), F.col(head).alias("token"),
                      F.array(*[F.col(c) for c in context]).cast("array<int>").alias("context"))
             for name, both in contexts.items() for head, context in zip(("s1", "s2"), both)]
    return rows.select("train", F.explode(F.array(*cases)).alias("c")).select("c.*", "train")


def fit_token_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of coarse, then fine tokens after the tokens and regime before them.

    ``context`` lists what is known, the most telling first, and appears at every length from none on; ``model``
    says whether the regime is part of it.  ``n`` counts how often ``token`` came.
    """
    changes = materialize(md.bar_changes(numbered_bars(spark, data_dir)))
    size = float(changes.agg(F.avg(F.abs("d_close"))).first()[0] or 0.0)
    tokens = md.encode_bars(md.fit_tokenizer(changes), changes).withColumn("train", F.lit(True))
    cases = _token_cases(tokens, size).where(F.col("model").startswith("long"))
    counts = materialize(beginning_counts(cases.groupBy("model", "head", "context", "token").agg(F.count(F.lit(1)).alias("n"))))
    return next_token_probabilities(counts, counts, 1 << md.COARSE_BITS, LONGEST_CONTEXT)


def evaluate_token_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out loss of next-token predictions per head: frequencies, one token or more of history, each with regime.

    The first 80 % of each symbol's bars train tokenizer and counts, the rest is scored (mean negative natural log
    of the probability given to the token that came).  Long contexts back off to shorter ones.
    """
    changes = materialize(md.bar_changes(numbered_bars(spark, data_dir)))
    sizes = changes.groupBy("symbol").agg(F.floor((F.max("rn") + 1) * F.lit(HOLDOUT_TRAIN)).alias("_cut"))
    changes = materialize(changes.join(sizes, "symbol").withColumn("train", F.col("rn") < F.col("_cut")))
    size = float(changes.where("train").agg(F.avg(F.abs("d_close"))).first()[0] or 0.0)
    tokens = md.encode_bars(md.fit_tokenizer(changes.where("train")), changes)
    cases = materialize(_token_cases(tokens, size).groupBy("model", "head", "context", "token").agg(
        F.count_if("train").alias("n"), F.count_if(~F.col("train")).alias("held_out")))
    counts = materialize(beginning_counts(cases.drop("held_out")))
    scored = next_token_probabilities(cases.drop("n").where("held_out > 0"), counts, 1 << md.COARSE_BITS, LONGEST_CONTEXT)
    return scored.groupBy("model", "head").agg(
        F.sum("held_out").alias("n_tokens"), F.try_divide(F.sum(-F.log("prob") * F.col("held_out")), F.sum("held_out")).alias("mean_loss"))


def _window_examples(bars: DataFrame) -> DataFrame:
    """Features of every whole window with the label of its last bar and a part of the series, stored for all epochs.

    The first 70 % of a series train, the next 15 % choose the epoch, the rest tests it.  A series' last bar is no
    example, as nothing follows it.
    """
    labelled = apply_labels(with_peaks(bars, ["symbol"])).drop(BLOCK).withColumn("label", F.col("label").cast("long"))
    parts = split_by_fractions(labelled, [("train", TRAIN_FRACTION), ("val", TRAIN_FRACTION + VAL_FRACTION)], "test")
    keep = ["symbol", "ts", "rn", "n", "label", "split"]
    return materialize(feature_table(parts, keep, levels=0).where(F.col("rn") <= F.col("n") - 2))


def fit_reversal_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reversal classifier on whole windows; one row per epoch that lowered the focal loss, the best by validation F1 marked.

    Precision, recall and F1 are those of the test part, which plays no role in fit or choice.
    """
    epochs, best = fit_classifier(_window_examples(numbered_bars(spark, data_dir)))
    rows = [(e.number, e.alpha, e.loss, *e.quality("test"), e is best, e.model.weights.tolist(), e.model.bias) for e in epochs]
    return spark.createDataFrame(rows, "epoch int, alpha double, train_loss double, precision double, recall double, f1 double, "
                                       "best boolean, coefficients array<double>, intercept double")


def score_windows(spark: SparkSession, data_dir: str, window: int = WINDOW) -> DataFrame:
    """Probability of a top reversal at the last bar of every symbol, from exactly its last ``window`` bars.

    A symbol with fewer bars, or with an unknown price among them, gets a ``reason`` and no probability.
    """
    bars = numbered_bars(spark, data_dir)
    last = feature_table(bars.where(F.col("rn") >= F.col("n") - window), ["symbol"], length=window)
    scored = probabilities(last, {0: best_classifier(spark, data_dir)}, ["symbol"]).drop("run_id")
    ends = bars.where(F.col("rn") == F.col("n") - 1).select("symbol", F.col("ts").alias("bar_time"), "n")
    reason = F.when(F.col("n") < window, F.lit(f"fewer than {window} bars")).when(F.col("prob").isNull(), F.lit("unknown price"))
    return ends.join(scored, "symbol", "left").select("symbol", "bar_time", "prob", reason.alias("reason"))


def cumulative(probs: list[float], temperature: float = 1.0, top_k: int = 0, top_p: float = 1.0) -> list[float]:
    """Running totals of next-token probabilities after temperature, top-k and nucleus filtering.

    Tokens outside the ``top_k`` likeliest (0: all), or outside the likeliest that together first reach ``top_p``,
    get no share.  A temperature under 1 favours likely tokens.
    """
    weights = [p ** (1.0 / temperature) for p in probs]
    total, mass = sum(weights), 0.0
    kept = [0.0] * len(weights)
    for rank, i in enumerate(sorted(range(len(weights)), key=lambda i: (-weights[i], i))):
        if rank and (mass >= top_p or (top_k and rank >= top_k)):
            break
        kept[i] = weights[i] / total
        mass += kept[i]
    return [min(x / mass, 1.0) for x in accumulate(kept)]


def regime_shares(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Next-token probabilities per regime from counts ``[regime, previous coarse, coarse, fine]``.

    Returns coarse tokens as ``[regime, previous, coarse]`` and fine ones as ``[regime, previous, coarse, fine]``.  A
    context seen in few bars of its regime leans on the same context in all regimes: that share weighs as much as
    the context has had different tokens in the regime.
    """
    found = []
    for own in (pairs.sum(axis=3), pairs):
        everywhere = own.sum(axis=0) + 1.0
        everywhere /= everywhere.sum(axis=-1, keepdims=True)
        kinds = np.maximum((own > 0).sum(axis=-1, keepdims=True), 1)
        found.append((own + kinds * everywhere) / (own.sum(axis=-1, keepdims=True) + kinds))
    return found[0], found[1]


def _regime(rise: Column, move: Column, size: float) -> Column:
    """Number of the regime after ``REGIME_BARS`` bars whose close rose by ``rise`` in moves of ``move`` on average."""
    return F.coalesce((rise > 0).cast("int") * 2 + (move > size).cast("int"), F.lit(0))


class _PathSampler:
    """Token paths of every forecast job, drawn from a model of the bars up to the end of the job's own context.

    Models are kept for up to ``VERSIONS`` dates among the jobs' ends, and a job takes the last one at or before its
    end; with no more different ends than that, each job has a model of all bars before it.  Signs and scales of
    the tokenizer come from the last of up to ``TOKENIZERS`` dates.  The regime at the end of a job's context decides
    which transitions its path follows.  Every path starts from the last bar of its own context, for request jobs the
    request's own candles.  Jobs with fewer than ``MIN_CONTEXT`` context bars, or fewer bars than that before their
    end, get no path.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        bars = numbered_bars(spark, data_dir)
        self.tables = ForecastTables(spark, data_dir, bars)
        contexts = self.tables.contexts.where(F.col("n_bars") >= MIN_CONTEXT)
        past = block_window(["symbol"]).rowsBetween(-REGIME_BARS, -1)
        changes = md.bar_changes(bars).withColumn("at", F.unix_micros("ts"))
        changes = materialize(core_rows(with_halo(changes.drop(BLOCK), before=REGIME_BARS, after=0).select(
            "*", F.sum("d_close").over(past).alias("rise"), F.avg(F.abs("d_close")).over(past).alias("move"))).drop(BLOCK))
        enough = changes.select("at").orderBy("at").limit(MIN_CONTEXT).agg(F.max("at")).first()[0] or 0
        ends = materialize(contexts.groupBy("forecast_id").agg(F.unix_micros(F.max("ts")).alias("end")).where(F.col("end") >= enough))
        self.ends = self._dates(ends.select("end").distinct(), VERSIONS)
        cuts = self._dates(ends, TOKENIZERS).tolist() or [LATEST]
        self.bounds = [*cuts, LATEST + 1]
        versions = F.array(*[F.lit(int(e)) for e in self.ends]).cast("array<long>")
        ends = ends.withColumn("end", F.array_max(F.filter(versions, lambda v: v <= F.col("end"))))
        recent = contexts.where(F.col("pos") >= F.col("n_bars") - 1 - REGIME_BARS).withColumn("rn", F.col("pos").cast("long"))
        own = md.bar_changes(recent, ["forecast_id"])
        last = own.groupBy("forecast_id").agg(
            F.sum("d_close").alias("rise"), F.avg(F.abs("d_close")).alias("move"),
            F.max_by(F.struct(*[f"d_{c}" for c in md.TOKEN_CHANNELS]), "rn").alias("bar")).select("forecast_id", "rise", "move", "bar.*")
        last = materialize(last.join(ends, "forecast_id"))
        tokens, starts = [], []
        for cut, (begin, until) in enumerate(zip(self.bounds, self.bounds[1:])):
            known = changes.where(F.col("at") <= begin)
            model, size = md.fit_tokenizer(known), float(known.agg(F.avg(F.abs("d_close"))).first()[0] or 0.0)
            regime = _regime(F.col("rise"), F.col("move"), size).alias("regime")
            tokens.append(md.encode_bars(model, changes.where(F.col("at") < until)).select(
                F.lit(cut).alias("cut"), "symbol", "rn", "at", regime, "s1", "s2", "z"))
            scale = {name: F.array(*[F.lit(float(x)) for x in values])
                     for name, values in (("center", model.stages[1].mean), ("spread", model.stages[1].std))}
            starts.append(md.encode_bars(model, last.where((F.col("end") >= begin) & (F.col("end") < until))).select(
                "forecast_id", "end", regime, F.col("s1").alias("start_s1"), *[v.alias(k) for k, v in scale.items()]))
        self.tokens = materialize(reduce(DataFrame.unionByName, tokens))
        self.starts = materialize(reduce(DataFrame.unionByName, starts))

    @staticmethod
    def _dates(ends: DataFrame, most: int) -> np.ndarray:
        """Up to ``most`` of the ends, the first among them, with about equally many ends between."""
        shares = F.array(*[F.lit(i / most) for i in range(most)])
        first, others = ends.agg(F.min("end"), F.percentile_approx("end", shares)).first()
        return np.array(sorted({first, *others}) if others else [], np.int64)

    def _models(self, temperature: float, top_k: int, top_p: float) -> DataFrame:
        """Per date: running totals of next-token probabilities per regime and context, and the mean bar of every code."""
        ends, bounds, n1, n2 = self.ends, self.bounds, 1 << md.COARSE_BITS, 1 << md.FINE_BITS
        dims = len(md.TOKEN_CHANNELS)

        def next_end(at: pd.Series) -> pd.Series:
            return pd.Series(np.append(ends, LATEST)[np.searchsorted(ends, at)])

        counts = md.token_pairs(self.tokens, ["cut", "symbol"]).groupBy(
            "cut", F.pandas_udf(next_end, "long")("at").alias("end"), "regime", "prev_s1", "s1", "s2").agg(
            F.count(F.lit(1)).alias("n"), F.array(*[F.sum(F.col("z")[i]) for i in range(dims)]).alias("z"))

        def add_up(rows: pd.DataFrame) -> pd.DataFrame:
            cut = int(rows["cut"].iloc[0])
            pairs, codes, sums, out = np.zeros((REGIMES, n1, n1, n2)), np.zeros((n1, n2)), np.zeros((n1, n2, dims)), []
            ranges = dict(list(rows.groupby("end")))
            for end in sorted({*ends[(ends >= bounds[cut]) & (ends < bounds[cut + 1])].tolist(), *ranges}):
                if end in ranges:
                    own = ranges[end]
                    s1, s2, n = own["s1"].to_numpy(), own["s2"].to_numpy(), own["n"].to_numpy()
                    np.add.at(codes, (s1, s2), n)
                    np.add.at(sums, (s1, s2), np.stack(own["z"]))
                    known = own["prev_s1"].notna().to_numpy()
                    np.add.at(pairs, (own["regime"].to_numpy()[known], own["prev_s1"][known].astype(int), s1[known], s2[known]), n[known])
                if not bounds[cut] <= end < bounds[cut + 1]:
                    continue
                totals = [[cumulative(p, temperature, top_k, top_p) for p in shares.reshape(-1, shares.shape[-1]).tolist()]
                          for shares in regime_shares(pairs)]
                means = (sums / np.maximum(codes, 1)[..., None]).reshape(-1, dims)
                out.append((end, *totals, means.tolist()))
            return pd.DataFrame(out, columns=["end", "coarse", "fine", "means"])

        return counts.groupBy("cut").applyInPandas(
            add_up, "end long, coarse array<array<double>>, fine array<array<double>>, means array<array<double>>")

    def paths(self, temperature: float, top_k: int, top_p: float) -> DataFrame:
        """Draw coarse then fine tokens step by step and decode them to scaled bars.

        Every draw hashes (seed, job, sample, step, head) to a uniform number, so paths repeat exactly whatever the
        partitioning.
        """
        n1, n2 = 1 << md.COARSE_BITS, 1 << md.FINE_BITS
        jobs = self.tables.jobs.select("forecast_id", "pred_len", "sample_count")
        models = materialize(self._models(temperature, top_k, top_p))
        samples = jobs.join(self.starts, "forecast_id").withColumn(
            "sample_id", F.explode(F.sequence(F.lit(0), F.col("sample_count") - 1)))
        samples = spread(samples, ["forecast_id", "sample_id"]).join(F.broadcast(models), "end")

        def uniform(step, head):
            return md5_u64(F.lit(SEED), F.col("forecast_id"), F.col("sample_id"), step, F.lit(head)).cast("double") / F.lit(2.0 ** 64)

        def draw(cdf, context, u, size):
            return F.least(F.size(F.filter(F.get(cdf, context), lambda c: c <= u)), F.lit(size - 1))

        def coarse(path, u):
            return F.array_append(path, draw("coarse", F.col("regime") * n1 + F.element_at(path, -1), u["s1"], n1))

        def fine(u, i):
            before, s1 = F.get("_coarse", i), F.get("_coarse", i + 1)
            return F.struct(s1.alias("s1"), draw("fine", (F.col("regime") * n1 + before) * n1 + s1, u["s2"], n2).alias("s2"))

        def decoded(t):
            return F.struct(t["s1"].alias("s1"), t["s2"].alias("s2"), F.get("means", t["s1"] * n2 + t["s2"]).alias("bar"))

        # Numbers are drawn in a column of their own: inside the functions below they would be hashed again for every token.
        drawn = samples.withColumn("_u", F.transform(F.sequence(F.lit(0), F.col("pred_len") - 1), lambda step: F.struct(
            *[uniform(step, head).alias(head) for head in ("s1", "s2")])))
        drawn = drawn.withColumn("_coarse", F.aggregate("_u", F.array("start_s1"), coarse))
        out = drawn.select("forecast_id", "sample_id", F.posexplode(F.transform(F.transform("_u", fine), decoded)).alias("step", "t"))
        return out.select("forecast_id", F.col("sample_id").cast("int"), F.col("step").cast("int"), "t.s1", "t.s2", *[
            F.col("t.bar")[i].alias(f"z_{c}") for i, c in enumerate(md.TOKEN_CHANNELS)])


def forecast_paths(spark: SparkSession, data_dir: str, temperature: float = 1.0, top_k: int = 0,
                   top_p: float = 0.9) -> DataFrame:
    """Sampled token paths of every forecast job, decoded to scaled bars."""
    return _PathSampler(spark, data_dir).paths(temperature, top_k, top_p)


def forecast_candles(spark: SparkSession, data_dir: str, temperature: float = 1.0, top_k: int = 0,
                     top_p: float = 0.9) -> DataFrame:
    """Whole forecasting job with the token model in the loop, reduced to one candle path per job.

    Sampled token paths are decoded to standardised log changes, mapped back
    with the tokenizer's channel statistics, chained from the last context
    close into candles (highs and lows repaired to contain open and close) and
    averaged over samples per step.
    """
    sampler = _PathSampler(spark, data_dir)
    d = sampler.paths(temperature, top_k, top_p).join(sampler.starts, "forecast_id").select("forecast_id", "sample_id", "step", *[
        (F.col(f"z_{c}") * F.col("spread")[i] + F.col("center")[i]).alias(f"d_{c}") for i, c in enumerate(md.TOKEN_CHANNELS)])
    jobs = sampler.tables.jobs.select("forecast_id", "symbol", "context_end", "pred_len", "timeframe")
    last = sampler.tables.stats.select(
        "forecast_id", F.col("last.close").alias("last_close"), F.col("last.volume").alias("last_volume"))
    d = d.join(last, on="forecast_id", how="inner")
    upto = Window.partitionBy("forecast_id", "sample_id").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumns({"_cum": F.sum("d_close").over(upto), "_cumv": F.sum("d_volume").over(upto)})
    prev_close = F.col("last_close") * F.exp(F.col("_cum") - F.col("d_close"))
    d = d.withColumns({"close": F.col("last_close") * F.exp(F.col("_cum")),
                       "open": prev_close * F.exp(F.col("d_open")),
                       "_h": prev_close * F.exp(F.col("d_high")), "_l": prev_close * F.exp(F.col("d_low")),
                       "volume": F.greatest(F.expm1(F.log1p(F.greatest(F.col("last_volume"), F.lit(0.0)))
                                                    + F.col("_cumv")), F.lit(0.0))})
    d = d.withColumns({"high": F.greatest("_h", "open", "close"), "low": F.least("_l", "open", "close")})
    mean = d.groupBy("forecast_id", "step").agg(*[F.avg(c).alias(c) for c in ("open", "high", "low", "close", "volume")])
    out = mean.join(future_steps(jobs), on=["forecast_id", "step"], how="left")
    return out.select("forecast_id", "step", "ts", "open", "high", "low", "close", "volume")


def train_reversal_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole classifier job over kline dumps and candle files: label, extract features once, fit, pick the best epoch, evaluate.

    One row per epoch that lowered the loss, with test precision, recall, F1
    and exact AUC; the epoch chosen by validation F1 is marked ``best``.
    """
    bars = materialize(number_rows(materialize(deduped_bars(spark, data_dir)), ["symbol"], ["ts"]))
    examples = _window_examples(bars)
    epochs, best = fit_classifier(examples)
    scored = probabilities(examples.where("split = 'test'"), {e.number: e.model for e in epochs}, ["label"])
    auc = {r.run_id: r.auc for r in roc_auc(scored.where("prob is not null")).collect()}
    rows = [(e.number, *e.quality("test"), auc.get(e.number, 0.5), e is best) for e in epochs]
    return spark.createDataFrame(rows, "epoch int, precision double, recall double, f1 double, auc double, best boolean")


def best_classifier(spark: SparkSession, data_dir: str) -> WindowClassifier:
    """The classifier with the best validation F1, fitted on the folder's bars."""
    return fit_classifier(_window_examples(numbered_bars(spark, data_dir)))[1].model


def serve_signal_requests(spark: SparkSession, data_dir: str, window: int = WINDOW) -> DataFrame:
    """Signal service over the request log: validate, take the last ``window`` candles, score, decide.

    Each valid request's candles form their own series, scored by the
    classifier fitted on the bar tables.
    Invalid requests keep their reason in ``status`` and NULL decision fields.
    """
    from barforge.sources.requests import (DEFAULT_THRESHOLD, SIGNAL_ENDPOINT, parse_requests, request_verdicts,
                                           unnest_candles)

    parsed = parse_requests(read_table(spark, data_dir, "candle_requests")).where(
        F.col("endpoint") == SIGNAL_ENDPOINT)
    verdicts = request_verdicts(parsed)
    thresholds = parsed.select("request_id", F.coalesce(F.col("req.threshold"), F.lit(DEFAULT_THRESHOLD))
                               .alias("threshold_used"))
    candles = unnest_candles(parsed).join(verdicts.where("valid").select("request_id"), "request_id", "left_semi")
    sizes = candles.groupBy("request_id").agg(F.max("idx").alias("_last"))
    recent = candles.join(sizes, "request_id").where(F.col("idx") > F.col("_last") - window)
    numbered = number_rows(recent.withColumn("amount", F.lit(0.0)), ["request_id"], ["idx"],
                           bucket=F.floor(F.col("idx") / F.lit(4096)).cast("long"))
    latest = feature_table(numbered, ["request_id", F.col("close").alias("latest_close"), F.col("high").alias("latest_high")],
                           length=window, series="request_id")
    scored = probabilities(latest, {0: best_classifier(spark, data_dir)}, ["request_id", "latest_close", "latest_high"]).drop("run_id")
    out = verdicts.join(thresholds, "request_id").join(scored, "request_id", "left")
    signal = F.col("prob") >= F.col("threshold_used")
    ok = F.col("valid") & F.col("prob").isNotNull()
    return out.select(
        "request_id", F.when(~F.col("valid"), F.col("reason")).when(ok, F.lit("ok")).otherwise(F.lit("not_scored"))
        .alias("status"), "symbol", "threshold_used",
        F.bround("prob", 4).alias("short_probability"),
        F.when(ok, F.format_string("%.1f%%", F.col("prob") * 100)).alias("short_probability_pct"),
        F.when(ok, signal).alias("is_short_signal"),
        F.when(ok, F.when(signal, F.lit("OPEN_SHORT_POSITION")).otherwise(F.lit("NO_SIGNAL"))).alias("signal_action"),
        "latest_close", "latest_high",
        F.when(ok, F.format_string("%.4f (-3.5%%)", F.col("latest_close") * 0.965)).alias("suggested_take_profit"),
        F.when(ok, F.format_string("%.4f (+0.8%%)", F.col("latest_high") * 1.008)).alias("suggested_stop_loss"))


def quantization_report(spark: SparkSession, data_dir: str, dims: int = 20, coarse: int = 10, beta: float = 0.05,
                        gamma0: float = 1.0, gamma: float = 1.1, zeta: float = 0.05) -> DataFrame:
    """Sign-code quality on the latent vectors: reconstruction error of coarse and full codes and the
    entropy-regularised quantiser loss (one row)."""
    import math

    emb = read_table(spark, data_dir, "embeddings")
    arr = F.slice(F.col("embedding"), 1, dims)
    kept = emb.where(F.col("embedding").isNotNull() & (F.size("embedding") >= dims)).select(
        F.transform(arr, lambda v: F.when(F.isnan(v.cast("double")), F.lit(0.0)).otherwise(
            F.coalesce(v.cast("double"), F.lit(0.0)))).alias("x"))
    norm = F.sqrt(F.aggregate("x", F.lit(0.0), lambda acc, v: acc + v * v))
    unit = 1.0 / math.sqrt(dims)
    z = kept.select(F.transform("x", lambda v: v / F.greatest(norm, F.lit(1e-12))).alias("z"))
    q = F.transform("z", lambda v: F.when(v > 0, F.lit(unit)).otherwise(F.lit(-unit)))
    qc = F.transform("z", lambda v, i: F.when(i >= coarse, F.lit(0.0)).when(v > 0, F.lit(unit)).otherwise(F.lit(-unit)))
    p = F.transform("z", lambda v: F.lit(1.0) / (F.lit(1.0) + F.exp(-4.0 * v / math.sqrt(dims))))

    def sq_err(code):
        return F.aggregate(F.zip_with("z", code, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v)

    def bin_h(v):
        return -(v * F.log(F.greatest(v, F.lit(1e-12))) + (1 - v) * F.log(F.greatest(1 - v, F.lit(1e-12))))

    rows = z.select(sq_err(q).alias("sq_full"), sq_err(qc).alias("sq_coarse"), p.alias("p"),
                    F.aggregate(F.transform(p, bin_h), F.lit(0.0), lambda acc, v: acc + v).alias("h_row"))
    agg = rows.agg(F.count(F.lit(1)).alias("n"), F.avg("sq_full").alias("commit"),
                   (F.avg("sq_full") / dims).alias("mse_full"), (F.avg("sq_coarse") / dims).alias("mse_coarse"),
                   F.avg("h_row").alias("h_row"),
                   *[F.avg(F.col("p")[i]).alias(f"pm{i}") for i in range(dims)])
    h_mean = sum((bin_h(F.col(f"pm{i}")) for i in range(dims)), F.lit(0.0))
    loss = F.lit(beta) * F.col("commit") + F.lit(zeta) * (F.lit(gamma0) * F.col("h_row") - F.lit(gamma) * h_mean)
    return agg.select(F.col("n").cast("long"), "mse_coarse", "mse_full", "commit", "h_row", h_mean.alias("h_mean"),
                      loss.alias("quantizer_loss"),
                      ((F.col("mse_coarse") + F.col("mse_full") + loss) / 2).alias("total_loss"))


EMBED_DIMS = 16


def frozen_projection(dims: int = EMBED_DIMS, seed: int = SEED):
    """A frozen feature extractor for windows: a fixed seeded random projection followed by tanh.

    Any callable mapping an array ``[n, length, channels]`` to ``[n, dims]`` can
    be passed to :func:`embed_windows` instead.
    """
    import numpy as np

    cache: dict[int, object] = {}

    def model(x):
        width = x.shape[1] * x.shape[2]
        if width not in cache:
            cache[width] = np.random.default_rng(seed).standard_normal((width, dims)) / np.sqrt(width)
        return np.tanh(x.reshape(x.shape[0], width) @ cache[width])

    return model


def embed_windows(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    """One feature vector per classifier window from a frozen model, written once for reuse.

    Bars travel to Python once; the model sees batches of windows cut there, and only its vectors come back.
    """
    extract = model or frozen_projection()
    windows = labelled_windows(spark, data_dir, lambda w: np.asarray(extract(scaled_windows(w).transpose(0, 2, 1)), float), 1)
    return materialize(windows.withColumnRenamed("features", "embedding"))


def train_forecaster(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole training job: clean bars, windows, tokenizer, token model; each step written and resumable.

    A step whose table is already complete in ``output_dir`` (from an earlier,
    possibly interrupted run over the same inputs) is read back instead of
    recomputed.  Returns one row per step with its row count and whether it
    was resumed.
    """
    import hashlib
    import os

    from barforge.operators.windows import chunk_rows
    from barforge.plans.bars import build_clean_dataset
    from barforge.session import checkpoint_dir

    stamp = hashlib.sha1(repr(source_stamp(spark, [table_path(data_dir, "kline_records"),
                                            table_path(data_dir, "candle_files")])).encode()).hexdigest()[:12]
    root = output_dir or os.path.join(checkpoint_dir(spark), "forecaster", stamp)
    keys = ["symbol", "segment_id"]
    report = []

    def step(name: str, build) -> DataFrame:
        path = os.path.join(root, name)
        resumed = path_exists(spark, os.path.join(path, "_SUCCESS"))
        if not resumed:
            build().write.mode("overwrite").parquet(path)
        table = spark.read.parquet(path)
        report.append((name, table.count(), resumed))
        return table

    clean = step("clean_bars", lambda: build_clean_dataset(spark, data_dir))
    numbered = number_rows(clean, keys, ["ts"])
    step("windows", lambda: chunk_rows(numbered, 512, 512).groupBy(*keys, "window_start").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))

    def tokens_build() -> DataFrame:
        changes = materialize(md.bar_changes(numbered, keys))
        return md.encode_bars(md.fit_tokenizer(changes), changes)

    tokens = step("tokens", tokens_build)
    step("codebook", lambda: md.codebook(tokens))
    step("token_model", lambda: md.transition_model(tokens, keys))
    return spark.createDataFrame(report, "step string, n_rows long, resumed boolean")
