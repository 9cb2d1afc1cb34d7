"""Next-token cross-entropy against a brute-force numpy computation on small hand-built scores."""

from __future__ import annotations

import math

import numpy as np
import pytest

from barforge.plans.tokens import token_cross_entropy


def brute_force(rows, targets, rise_weight=2.5):
    scores = {}
    for c, h, t, x in rows:
        scores.setdefault((c, h), {})[t] = x
    plain = {"s1": [], "s2": []}
    weighted = {"s1": [0.0, 0.0], "s2": [0.0, 0.0]}
    for (c, h), (target, rising) in targets.items():
        if (c, h) not in scores or target not in scores[(c, h)]:
            continue
        xs = np.array(list(scores[(c, h)].values()), dtype=float)
        ce = float(np.log(np.exp(xs - xs.max()).sum()) + xs.max() - scores[(c, h)][target])
        w = rise_weight if rising else 1.0
        plain[h].append(ce)
        weighted[h][0] += w * ce
        weighted[h][1] += w
    ce1, ce2 = np.mean(plain["s1"]), np.mean(plain["s2"])
    w1 = weighted["s1"][0] / (weighted["s1"][1] + 1e-8)
    w2 = weighted["s2"][0] / (weighted["s2"][1] + 1e-8)
    return ce1, ce2, (ce1 + ce2) / 2, w1, w2, (w1 + w2) / 2


def test_cross_entropy_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = []
    for c in range(6):
        for h in ("s1", "s2"):
            for t in range(16):
                rows.append((c, h, t, float(np.round(rng.normal(0, 3) * 16) / 16)))
    rows.append(rows[3])            # an exact copy counts once
    rows += [(9, "s1", t, 0.0) for t in range(16)]    # all tied: loss is log(16)
    rows += [(9, "s2", t, 700.0 + t) for t in range(16)]   # large logits stay finite
    targets = {(c, h): (int(rng.integers(0, 16)), bool(c % 2)) for c in range(6) for h in ("s1", "s2")}
    targets[(9, "s1")] = (4, True)
    targets[(9, "s2")] = (15, False)
    targets[(11, "s1")] = (1, False)    # no scores: padding, left out
    logits = spark.createDataFrame(rows, "context_id long, head string, token int, logit float")
    tdf = spark.createDataFrame([(c, h, t, r) for (c, h), (t, r) in targets.items()],
                                "context_id long, head string, target int, rising boolean")
    got = token_cross_entropy(logits, tdf).collect()[0]
    want = brute_force([(c, h, t, float(np.float32(x))) for c, h, t, x in rows], targets)
    assert got["contexts"] == 7
    for name, value in zip(["ce_coarse", "ce_fine", "loss", "weighted_coarse", "weighted_fine", "weighted_loss"], want):
        assert got[name] == pytest.approx(value, rel=1e-9, abs=1e-12)
    assert math.isfinite(got["ce_fine"])


def test_logged_scores_against_the_tokens_that_came(spark, data_root):
    import os

    from barforge.plans.tokens import next_token_loss
    from barforge.sources.tables import read_table

    folder = os.path.join(data_root, "sf0.001")
    scores, came = {}, {}
    for r in read_table(spark, folder, "token_logits").collect():
        scores.setdefault((r.context_id, r.head), {})[r.token] = float(r.logit)
    for r in read_table(spark, folder, "token_targets").collect():
        came[r.context_id, "s1"] = (r.next_s1, r.next_z_close > r.z_close)
        came[r.context_id, "s2"] = (r.next_s2, r.next_z_close > r.z_close)
    coarse, fine = [], []
    for key, (target, _) in came.items():
        if key in scores:
            xs = np.array(list(scores[key].values()))
            (coarse if key[1] == "s1" else fine).append(np.log(np.exp(xs - xs.max()).sum()) + xs.max() - scores[key][target])
    got = next_token_loss(spark, folder).first()
    assert got.contexts == len(coarse) > 0
    assert got.ce_coarse == pytest.approx(np.mean(coarse)) and got.ce_fine == pytest.approx(np.mean(fine))
