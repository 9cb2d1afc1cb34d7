"""Samplers, window tables and combined jobs against values worked out in plain Python."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from barforge.plans import features, forecasts, signals, tokens

LENGTH = 512


def digest(*parts) -> int:
    return int(hashlib.md5("|".join(map(str, parts)).encode()).hexdigest()[:16], 16)


@pytest.fixture(scope="module")
def train_bars(spark, sf001) -> dict[str, list]:
    rows = features.split_holdout(spark, sf001).where("split = 'train'").orderBy("symbol", "ts").collect()
    found: dict[str, list] = {}
    for r in rows:
        found.setdefault(r.symbol, []).append(r.ts)
    return {s: times for s, times in found.items() if len(times) - LENGTH - 1 > 0}


def test_sampled_tokens_are_candidates(spark, sf001):
    kept = tokens.filter_candidates(spark, sf001).where("setting = 'top_p_0.9'")
    allowed = {(r.context_id, r["head"], r.token) for r in kept.collect()}
    best: dict[tuple, tuple] = {}
    for r in spark.read.parquet(f"{sf001}/token_logits.parquet").collect():
        best[r.context_id, r["head"]] = max(best.get((r.context_id, r["head"]), (-1e300, 0)), (r.logit, -r.token))
    rows = tokens.sample_candidates(spark, sf001).collect()
    assert {(r.context_id, r["head"]) for r in rows} == set(best) and len(rows) == len(best)
    for r in rows:
        assert r.best_token == -best[r.context_id, r["head"]][1]
        assert (r.context_id, r["head"], r.sampled_token) in allowed


def test_served_forecasts_have_a_status_and_the_answering_job(spark, sf001):
    verdicts = {r.request_id: r for r in forecasts.validate_requests(spark, sf001).where(
        "endpoint = '/api/v1/forecast/timeseries'").collect()}
    jobs: dict[int, list] = {}
    for r in spark.read.parquet(f"{sf001}/forecast_jobs.parquet").where("request_id IS NOT NULL").collect():
        jobs.setdefault(r.request_id, []).append((-r.created_at.timestamp(), r.forecast_id))
    rows = forecasts.serve_forecast_requests(spark, sf001).collect()
    assert sorted(r.request_id for r in rows) == sorted(verdicts)
    for r in rows:
        v = verdicts[r.request_id]
        status = v.reason if not v.valid else "ok" if r.request_id in jobs else "no_forecast"
        assert r.status == status
        assert r.forecast_id == (min(jobs[r.request_id])[1] if status == "ok" else None)


def test_evaluation_combines_its_parts(spark, sf001):
    rows = {r.run_id: r for r in signals.evaluate_reversal_classifier(spark, sf001).collect()}
    parts = {"auc": signals.roc_auc(spark, sf001), "f1": signals.classification_metrics(spark, sf001),
             "win_rate_pct": signals.threshold_sweep(spark, sf001).where("threshold = 0.8")}
    for column, part in parts.items():
        for r in part.collect():
            assert rows[r.run_id][column] == pytest.approx(r[column])
