"""Signal evaluation jobs: classifier metrics, trade outcomes, threshold sweeps, decisions, model selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.operators import metrics as m
from barforge.operators.indicators import with_atr
from barforge.operators.labels import label_reversals as apply_labels
from barforge.operators.labels import with_peaks
from barforge.operators.series import BLOCK
from barforge.operators.trades import one_at_a_time, short_exits, trade_report
from barforge.plans.features import numbered_bars
from barforge.session import job_folder, materialize, write_table
from barforge.sources.tables import read_table

SIGNAL_THRESHOLD = 0.80
SWEEP_THRESHOLDS = (0.50, 0.65, 0.75, 0.80, 0.85, 0.90)
WIN_DROP_PCT = 2.5
WIN_RISK_PCT = 1.0
ATR_WIN_DROP = 2.0
ATR_WIN_RISK = 0.8
TAKE_PROFIT = 0.965
STOP_LOSS = 1.008


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.latest_scores(read_table(spark, data_dir, "signal_scores"))


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "signal_scores").select("run_id").distinct()


def labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest scores joined to the reversal label of their bar (scores without a bar are ignored)."""
    return _labelled(_scores(spark, data_dir), numbered_bars(spark, data_dir))


def _labelled(scores: DataFrame, bars: DataFrame) -> DataFrame:
    labels = apply_labels(with_peaks(bars, ["symbol"])).select("symbol", F.col("ts").alias("bar_time"), "label")
    return scores.join(labels, on=["symbol", "bar_time"], how="inner")


def classification_metrics(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Precision, recall and F1 per classifier run at ``threshold``."""
    return m.confusion(labelled_scores(spark, data_dir), _runs(spark, data_dir), threshold)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC per run with labelled scores."""
    return m.roc_auc(labelled_scores(spark, data_dir), exact=True)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC per run from finely binned scores, for score tables too large to rank exactly."""
    return m.roc_auc(labelled_scores(spark, data_dir), exact=False)


def focal_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and summed binary focal loss per run."""
    return m.focal_losses(labelled_scores(spark, data_dir))


def _outcome_bars(bars: DataFrame, with_atr_pct: bool = False) -> DataFrame:
    if with_atr_pct:
        bars = with_atr(bars, ["symbol"]).drop(BLOCK)
    return m.trade_windows(bars, ["symbol"]).where("complete").withColumnRenamed("ts", "bar_time")


def _outcomes(scores: DataFrame, bars: DataFrame, min_prob: float, atr: bool = False) -> DataFrame:
    joined = scores.where(F.col("prob") >= min_prob).join(_outcome_bars(bars, atr), on=["symbol", "bar_time"], how="inner")
    if atr:
        used = F.when(F.col("entry_atr_pct").isNull(), F.lit(1.0)).otherwise(
            F.greatest(F.col("entry_atr_pct"), F.lit(1e-5)))
        return joined.select("*", used.alias("used_atr_pct"), *m.outcome_columns(F.lit(ATR_WIN_DROP) * used, F.lit(ATR_WIN_RISK) * used))
    return joined.select("*", *m.outcome_columns(F.lit(WIN_DROP_PCT), F.lit(WIN_RISK_PCT)))


def signal_outcomes(spark: SparkSession, data_dir: str, threshold: float = SIGNAL_THRESHOLD) -> DataFrame:
    """Short-trade outcome of each confident score over the 12 bars after the entry bar."""
    out = _outcomes(_scores(spark, data_dir), numbered_bars(spark, data_dir), threshold)
    return out.select("run_id", "symbol", "bar_time", "entry_ts", "prob", "entry_close", "drop_pct", "risk_pct", "win")


def signal_outcomes_atr(spark: SparkSession, data_dir: str, threshold: float = SIGNAL_THRESHOLD) -> DataFrame:
    """Trade outcomes with win thresholds scaled by the entry bar's ATR percent."""
    out = _outcomes(_scores(spark, data_dir), numbered_bars(spark, data_dir), threshold, atr=True)
    return out.select("run_id", "symbol", "bar_time", "prob", F.col("used_atr_pct").alias("atr_pct"),
                      "drop_pct", "risk_pct", "win")


def backtest_short_trades(spark: SparkSession, data_dir: str, threshold: float = SIGNAL_THRESHOLD,
                          output_dir: str | None = None) -> DataFrame:
    """Trade ledger of a backtest: a short at each confident signal, one open trade per run and symbol.

    Writes the ledger (``trades``) and its account per run (``report``) and returns the ledger.
    """
    folder = job_folder(spark, "backtest_short_trades", output_dir)
    exits = short_exits(numbered_bars(spark, data_dir), ["symbol"]).withColumnRenamed("ts", "bar_time")
    signals = _scores(spark, data_dir).where(F.col("prob") >= threshold).join(exits, ["symbol", "bar_time"])
    trades = one_at_a_time(signals.drop("prob"), ["run_id", "symbol"])
    returned = (F.col("entry_close") - F.col("exit_price")) / F.col("entry_close") * 100
    ledger = write_table(trades.select("run_id", "symbol", "bar_time", "entry_ts", "exit_ts", "exit_reason",
                                       "entry_close", "exit_price", returned.alias("return_pct")), f"{folder}/trades")
    write_table(trade_report(ledger), f"{folder}/report")
    return ledger


def _sweep(scores: DataFrame, bars: DataFrame, runs: DataFrame, thresholds: tuple[float, ...]) -> DataFrame:
    outcomes = materialize(_outcomes(scores, bars, min(thresholds)).select(
        "run_id", "prob", "drop_pct", "risk_pct", "win"))
    levels = F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold")
    hits = outcomes.select("*", levels).where(F.col("prob") >= F.col("threshold"))
    agg = hits.groupBy("run_id", "threshold").agg(
        F.count(F.lit(1)).alias("signals"), F.count_if("win").alias("wins"),
        F.avg("drop_pct").alias("mean_drop_pct"), F.avg("risk_pct").alias("mean_risk_pct"))
    grid = runs.select("run_id", levels)
    out = grid.join(agg, on=["run_id", "threshold"], how="left")
    return out.select("run_id", "threshold", F.coalesce(F.col("signals"), F.lit(0)).cast("long").alias("signals"),
                      F.coalesce(F.col("wins") / F.col("signals") * 100, F.lit(0.0)).alias("win_rate_pct"),
                      F.coalesce(F.col("mean_drop_pct"), F.lit(0.0)).alias("mean_drop_pct"),
                      F.coalesce(F.col("mean_risk_pct"), F.lit(0.0)).alias("mean_risk_pct"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals, win rate, mean drop and mean risk per run at six probability thresholds."""
    return _sweep(_scores(spark, data_dir), numbered_bars(spark, data_dir), _runs(spark, data_dir), SWEEP_THRESHOLDS)


def signal_decisions(spark: SparkSession, data_dir: str, threshold: float = SIGNAL_THRESHOLD) -> DataFrame:
    """The latest score of each run and symbol as a trade decision with take-profit and stop-loss text."""
    latest = _scores(spark, data_dir).groupBy("run_id", "symbol").agg(
        F.max(F.struct("bar_time", "prob")).alias("_l"))
    latest = latest.select("run_id", "symbol", F.col("_l.bar_time").alias("bar_time"), F.col("_l.prob").alias("prob"))
    bars = numbered_bars(spark, data_dir).select("symbol", F.col("ts").alias("bar_time"), "close", "high")
    out = latest.join(bars, on=["symbol", "bar_time"], how="inner")
    signal = F.col("prob") >= threshold
    return out.select(
        "run_id", "symbol", "bar_time", F.bround("prob", 4).alias("short_probability"),
        F.format_string("%.1f%%", F.col("prob") * 100).alias("short_probability_pct"),
        signal.alias("is_short_signal"),
        F.when(signal, F.lit("OPEN_SHORT_POSITION")).otherwise(F.lit("NO_SIGNAL")).alias("signal_action"),
        F.col("close").alias("latest_close"), F.col("high").alias("latest_high"),
        F.format_string("%.4f (-3.5%%)", F.col("close") * TAKE_PROFIT).alias("suggested_take_profit"),
        F.format_string("%.4f (+0.8%%)", F.col("high") * STOP_LOSS).alias("suggested_stop_loss"))


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best epoch per run: highest F1 (latest epoch on ties) for classifiers, else lowest validation loss."""
    logs = read_table(spark, data_dir, "training_metrics")
    per_epoch = logs.groupBy("run_id", "epoch").agg(
        F.max(F.struct(F.col("logged_at"), (-F.col("val_loss")).alias("neg_loss"), "model_kind", "symbol", "val_loss",
                       "f1")).alias("_e"))
    per_epoch = per_epoch.select("run_id", "epoch", "_e.model_kind", "_e.symbol", "_e.val_loss", "_e.f1")
    classifier = F.col("model_kind") == "classifier"
    by_f1 = F.when(classifier & F.col("f1").isNotNull(), F.struct(F.col("f1"), F.col("epoch")))
    by_loss = F.when(~classifier, F.struct((-F.col("val_loss")).alias("l"), (-F.col("epoch")).alias("e")))
    best = per_epoch.groupBy("run_id").agg(
        F.first("model_kind").alias("model_kind"), F.first("symbol").alias("symbol"),
        F.count_distinct("epoch").cast("long").alias("epochs"),
        F.max_by(F.struct("epoch", "val_loss", "f1"), by_f1).alias("_c"),
        F.max_by(F.struct("epoch", "val_loss", "f1"), by_loss).alias("_o"))
    pick = F.when(F.col("model_kind") == "classifier", F.col("_c")).otherwise(F.col("_o"))
    return best.select("run_id", "model_kind", "symbol", pick["epoch"].cast("int").alias("best_epoch"),
                       pick["val_loss"].alias("val_loss"),
                       F.when(F.col("model_kind") == "classifier", pick["f1"]).alias("f1"), "epochs")


def evaluate_reversal_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: label metrics, AUC, outcomes at the default threshold and the best epoch.

    Labels and outcomes share one table of bars and one of latest scores.
    """
    scores, bars = materialize(_scores(spark, data_dir)), numbered_bars(spark, data_dir)
    labelled = materialize(_labelled(scores, bars))
    runs = _runs(spark, data_dir)
    conf = m.confusion(labelled, runs).select("run_id", "precision", "recall", "f1")
    auc = m.roc_auc(labelled).select("run_id", "auc")
    sweep = _sweep(scores, bars, runs, (SIGNAL_THRESHOLD,)).drop("threshold")
    best = select_best_model(spark, data_dir).select("run_id", "best_epoch")
    out = (conf.join(auc, on="run_id", how="left").join(sweep, on="run_id", how="left")
           .join(best, on="run_id", how="left"))
    return out.select("run_id", "precision", "recall", "f1", F.coalesce(F.col("auc"), F.lit(0.5)).alias("auc"),
                      "signals", "win_rate_pct", "mean_drop_pct", "mean_risk_pct", "best_epoch")
