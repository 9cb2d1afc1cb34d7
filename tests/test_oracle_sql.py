"""Jobs agree with their DuckDB reference SQL on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from barforge.plans import bars, forecasts, tokens
from barforge.plans.oracle import ORACLE_SQL
from frames import compare, duck_frame



def _flat_candles(rows):
    out = []
    for r in rows:
        candles = r["forecasted_candles"]
        if candles is None:
            continue
        for c in list(candles):
            out.append({"request_id": r["request_id"], "forecast_id": r["forecast_id"], **dict(c)})
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nested_forecasts_match_reference_sql(spark, data_root, folder):
    """Top-level fields as in the statement; the nested candles in time order and equal step by step."""
    import pandas as pd

    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip("no such table folder")
    got = forecasts.nest_forecasts(spark, data_dir)
    expected = duck_frame(data_dir, ORACLE_SQL["nest_forecasts"])
    keys = ["request_id", "forecast_id"]
    top = [c for c in expected.columns if c != "forecasted_candles"]
    problems = compare(got.drop("forecasted_candles"), expected[top], keys, rel=1e-9, abs_tol=1e-12)
    assert not problems, problems[:10]
    got_c = _flat_candles([r.asDict(recursive=True) for r in got.collect()])
    exp_c = _flat_candles(expected.to_dict("records"))
    for a, b in zip(got_c, got_c[1:]):
        if a["forecast_id"] == b["forecast_id"]:
            assert a["openTime"] < b["openTime"]
    assert len(got_c) == len(exp_c)
    if exp_c:
        problems = compare(spark.createDataFrame(pd.DataFrame(got_c)), pd.DataFrame(exp_c), keys + ["openTime"],
                           rel=1e-9, abs_tol=1e-8)
        assert not problems, problems[:10]
