"""The approximate profile and AUC jobs stay within their stated error of the exact reference SQL."""

from __future__ import annotations

import os

import numpy as np
import pytest

from barforge.plans import bars, signals
from barforge.plans.oracle import CANDLE_BARS_SQL, PROFILE_CANDLES_SQL, ROC_AUC_SQL
from frames import compare, duck_frame, spark_rows

EXACT_PROFILE = ["symbol", "column_name", "n", "missing", "mean", "std", "min", "max", "first_ts", "last_ts"]
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def _folders(data_root):
    return [d for d in (os.path.join(data_root, "sf0.01"), os.path.join(data_root, "odd")) if os.path.isdir(d)]


def _rank_ok(sorted_values: np.ndarray, v: float, q: float) -> bool:
    """Some 1-based ascending rank held by ``v`` lies within 0.001*n + 1 of q*n."""
    n = len(sorted_values)
    lo = int(np.searchsorted(sorted_values, v, side="left")) + 1
    hi = int(np.searchsorted(sorted_values, v, side="right"))
    if hi < lo:
        return False
    target, slack = q * n, 0.001 * n + 1
    nearest = min(max(target, lo), hi)
    return abs(nearest - target) <= slack


def test_approx_profile_within_rank_error(spark, data_root):
    for folder in _folders(data_root):
        got = bars.approx_profile_candles(spark, folder)
        exact = duck_frame(folder, PROFILE_CANDLES_SQL)
        problems = compare(got, exact, ["symbol", "column_name"], rel=1e-9, abs_tol=1e-9, columns=EXACT_PROFILE)
        assert not problems, problems[:10]
        table = duck_frame(folder, CANDLE_BARS_SQL)
        for r in spark_rows(got):
            values = np.sort(table.loc[table["symbol"] == r["symbol"], r["column_name"]].dropna().to_numpy(float))
            for name, q in QUARTILES.items():
                if len(values) == 0:
                    assert r[name] is None
                else:
                    assert _rank_ok(values, r[name], q), (r["symbol"], r["column_name"], name, r[name])


def test_approx_auc_within_relative_error(spark, data_root):
    for folder in _folders(data_root):
        got = {r["run_id"]: r for r in spark_rows(signals.approx_roc_auc(spark, folder))}
        exact = duck_frame(folder, ROC_AUC_SQL)
        assert len(got) == len(exact)
        for e in exact.itertuples(index=False):
            r = got[e.run_id]
            assert (r["positives"], r["negatives"]) == (e.positives, e.negatives)
            if e.positives == 0 or e.negatives == 0:
                assert r["auc"] == 0.5
            else:
                assert r["auc"] == pytest.approx(e.auc, rel=0.002)
