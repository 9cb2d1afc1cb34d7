"""Candle tokenizer and token-model jobs: error bounds, repeatable codes, no look at later bars."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from barforge.plans import models, tokens
from barforge.plans.features import split_holdout


def test_held_out_bars_survive_the_tokenizer(spark, sf001):
    out = tokens.tokenize_candles(spark, sf001)
    z = tokens.scaled_parts(spark, sf001).where("split = 'test'").select("symbol", "ts", "z")
    both = out.join(z, ["symbol", "ts"]).toPandas()
    assert len(both) == split_holdout(spark, sf001).where("split = 'test'").count()
    real, coarse, full = (np.stack(both[c]) for c in ("z", "coarse", "full"))
    assert np.mean((real - coarse) ** 2) <= 0.20 * np.mean(real ** 2)
    assert np.mean((real - full) ** 2) <= 0.05 * np.mean(real ** 2)
    for c in ("s1", "s2"):
        assert both[c].between(0, 1023).all()
    assert both.assign(v=both["coarse"].map(tuple)).groupby("s1")["v"].nunique().max() == 1
    assert both.assign(v=both["full"].map(tuple)).groupby(["s1", "s2"])["v"].nunique().max() == 1


def test_cumulative_filters_next_tokens():
    probs = [0.1, 0.5, 0.4]
    assert models.cumulative(probs) == pytest.approx([0.1, 0.6, 1.0])
    assert models.cumulative(probs, top_k=1) == pytest.approx([0.0, 1.0, 1.0])
    assert models.cumulative(probs, top_p=0.8) == pytest.approx([0.0, 5 / 9, 1.0])
    assert models.cumulative(probs, temperature=0.5) == pytest.approx([0.01 / 0.42, 0.26 / 0.42, 1.0])


def test_regimes_shift_next_tokens_and_rare_ones_lean_on_all():
    """Made-up counts: coarse token 1 follows in regime 3, token 0 elsewhere; regime 2 was never seen."""
    pairs = np.zeros((4, 8, 8, 8))
    pairs[0, 5, 0, 2], pairs[1, 5, 0, 2], pairs[3, 5, 1, 4] = 30, 10, 40
    coarse, fine = models.regime_shares(pairs)
    assert coarse.sum(axis=-1) == pytest.approx(np.ones((4, 8))) and fine.sum(axis=-1) == pytest.approx(np.ones((4, 8, 8)))
    assert coarse[3, 5, 1] > 0.98 and coarse[0, 5, 0] > 0.98
    assert coarse[2, 5, 0] == pytest.approx(41 / 88) and coarse[3, 5, 1] == pytest.approx((40 + 41 / 88) / 41)
    assert (coarse > 0).all() and (fine > 0).all()


def test_forecasts_follow_the_regime(spark, sf001):
    """The same jobs in another regime draw other tokens; in their own regime they draw the same ones again."""
    sampler = models._PathSampler(spark, sf001)
    key = ["forecast_id", "sample_id", "step"]
    own, again = (sampler.paths(1.0, 0, 1.0).select(*key, "s1", "s2") for _ in range(2))
    assert own.exceptAll(again).count() == 0
    sampler.starts = sampler.starts.withColumn("regime", 3 - F.col("regime"))
    assert own.exceptAll(sampler.paths(1.0, 0, 1.0).select(*key, "s1", "s2")).count() > 0


def test_paths_equal_a_plain_loop_and_hash_each_draw_once(spark, sf001):
    sampler = models._PathSampler(spark, sf001)
    paths = sampler.paths(1.0, 0, 0.9)
    assert paths._jdf.queryExecution().optimizedPlan().toString().count("md5(") == 2
    found = {}
    for r in paths.collect():
        found.setdefault((r.forecast_id, r.sample_id), {})[r.step] = (r.s1, r.s2, r.z_close)
    starts = {r.forecast_id: r for r in sampler.starts.collect()}
    totals = {r.end: r for r in sampler._models(1.0, 0, 0.9).collect()}
    for (job, sample), steps in sorted(found.items())[::25]:
        start, before = starts[job], starts[job].start_s1
        model = totals[start.end]
        for step in range(len(steps)):
            u1, u2 = (int(hashlib.md5(f"{models.SEED}|{job}|{sample}|{step}|{head}".encode()).hexdigest()[:16], 16) / 2.0 ** 64 for head in ("s1", "s2"))
            context = start.regime * 8 + before
            s1 = min(np.searchsorted(model.coarse[context], u1, "right"), 7)
            s2 = min(np.searchsorted(model.fine[context * 8 + s1], u2, "right"), 7)
            assert steps[step] == (s1, s2, pytest.approx(model.means[s1 * 8 + s2][3]))
            before = s1


def test_history_predicts_better_than_frequencies(spark, sf001):
    rows = {(r.model, r["head"]): r for r in models.evaluate_token_model(spark, sf001).collect()}
    assert len(rows) == 10 and len({r.n_tokens for r in rows.values()}) == 1
    assert all(0 < r.mean_loss < np.log(8) * 1.2 for r in rows.values())
    for head in ("s1", "s2"):
        loss = {m: r.mean_loss for (m, h), r in rows.items() if h == head}
        assert min(loss["long_history"], loss["long_history_regime"]) < loss["history"] < loss["frequencies"]


def test_token_probabilities_add_up_and_follow_the_formula(spark, sf001):
    rows = models.fit_token_model(spark, sf001).collect()
    found = {(r.model, r["head"], tuple(r.context), r.token): r for r in rows}
    kinds, total = {}, {}
    for (m, h, c, _), r in found.items():
        kinds[m, h, c], total[m, h, c] = kinds.get((m, h, c), 0) + 1, total.get((m, h, c), 0) + r.n

    def probability(m, h, c, token):
        shorter = probability(m, h, c[:-1], token) if c else 1 / 8
        n = found[m, h, c, token].n if (m, h, c, token) in found else 0
        return (n + kinds[m, h, c] * shorter) / (total[m, h, c] + kinds[m, h, c])

    assert {len(c) for _, _, c, _ in found} == {0, 1, 2, 3, 4, 5}
    assert all(r.prob == pytest.approx(probability(*key)) for key, r in found.items())
    for m, h, c in list(total)[::50]:
        assert sum(probability(m, h, c, t) for t in range(8)) == pytest.approx(1)


def test_forecast_candles_are_whole(spark, sf001):
    out = models.forecast_candles(spark, sf001)
    bad = out.where((F.col("high") < F.greatest("open", "close")) | (F.col("low") > F.least("open", "close"))
                    | (F.col("volume") < 0) | F.col("ts").isNull())
    assert out.count() > 0 and bad.count() == 0


def test_scores_use_the_last_bars_only(spark, sf001):
    rows = {r.symbol: r for r in models.score_windows(spark, sf001).collect()}
    sizes = {r.symbol: r["count"] for r in split_holdout(spark, sf001).groupBy("symbol").count().collect()}
    assert set(rows) == set(sizes)
    for symbol, n in sizes.items():
        assert (rows[symbol].prob is None) == (n < 400) == (rows[symbol].reason is not None)


def test_later_bars_change_no_forecast(spark, sf001, tmp_path):
    """Prices after the earliest backtest's context are made up; its forecast must stay."""
    jobs = spark.read.parquet(f"{sf001}/forecast_jobs.parquet").where("request_id IS NULL")
    before = models.forecast_candles(spark, sf001)
    first = before.join(jobs, "forecast_id", "left_semi").join(
        jobs.select("forecast_id", "context_end"), "forecast_id").orderBy("context_end", "forecast_id").first()
    later = F.timestamp_millis(F.coalesce("open_time", "alt_time_ms")) > F.lit(first.context_end).cast("timestamp")
    klines = spark.read.parquet(f"{sf001}/kline_records.parquet")
    klines.withColumns({c: F.when(later, F.lit("7.5")).otherwise(F.col(c)) for c in ("open", "high", "low", "close")}
                       ).write.parquet(str(tmp_path / "kline_records.parquet"))
    for name in ("forecast_jobs", "forecast_draws", "candle_requests"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf001}/{name}.parquet")
    after = models.forecast_candles(spark, str(tmp_path))
    mine = [sorted(tuple(r) for r in t.where(F.col("forecast_id") == first.forecast_id).collect()) for t in (before, after)]
    assert mine[0] and mine[0] == mine[1]


def test_every_forecast_learns_from_all_bars_before_it(spark, sf001):
    """Code means and transitions of each job's model add up to the bars at or before the job's end."""
    sampler = models._PathSampler(spark, sf001)
    ends = [r.end for r in sampler.starts.select("end").distinct().orderBy("end").collect()]
    at = np.sort([r["at"] for r in sampler.tokens.where(F.col("cut") == len(sampler.bounds) - 2).select("at").collect()])
    last = sampler._models(1.0, 0, 1.0).where(F.col("end") == ends[-1]).first()
    own = sampler.tokens.where((F.col("cut") == len(sampler.bounds) - 2) & (F.col("at") <= ends[-1]))
    assert own.count() == np.searchsorted(at, ends[-1], "right") > 2 * np.searchsorted(at, ends[0], "right")
    n2 = 1 << models.md.FINE_BITS
    for r in own.groupBy("s1", "s2").agg(F.avg(F.col("z")[3]).alias("close")).collect():
        assert last.means[r.s1 * n2 + r.s2][3] == pytest.approx(r.close, abs=1e-9)
