"""Small hand-worked cases for the operators, including odd rows."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from barforge.functions.parsing import parse_number, parse_time_text
from barforge.operators import forecast as fc
from barforge.operators import tokens as tk
from barforge.operators.cleaning import exact_quartiles, fill_forward_backward
from barforge.operators.indicators import with_atr
from barforge.operators.labels import label_reversals, with_peaks
from barforge.operators.segments import run_lengths, split_on_breaks, with_previous_close
from barforge.operators.series import number_rows
from barforge.operators.windows import chunk_rows, split_by_fractions
from barforge.sources.klines import candle_bars_from_records

T0 = datetime(2026, 3, 1)


def bars(spark, columns: dict[str, list], symbol="A"):
    n = len(next(iter(columns.values())))
    names = list(columns)
    rows = [(symbol, T0 + timedelta(minutes=i), *[None if columns[c][i] is None else float(columns[c][i])
                                                 for c in names]) for i in range(n)]
    schema = "symbol string, ts timestamp, " + ", ".join(f"{c} double" for c in names)
    return number_rows(spark.createDataFrame(rows, schema), ["symbol"], ["ts"])


def ordered(df, col):
    return [getattr(r, col) for r in df.orderBy("rn").collect()]


def test_parse_number_is_strict(spark):
    # Made-up cells covering each kind of unreadable text.
    texts = ["1.5", " 2 ", "1e-05", ".5", "-3", "", "NaN", "null", "abc", "-", "1,204.5", "1.2.3", "inf?", "Infinity",
             None, "1e999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_number("t").alias("v")).collect()]
    assert got == [1.5, 2.0, 1e-05, 0.5, -3.0] + [None] * 11


def test_parse_time_text(spark):
    df = spark.createDataFrame([("2026-01-02 03:04:05",), ("2026-01-02T03:04:05",), ("2026-02-30 00:00:00",),
                                ("yesterday",)], "t string")
    got = [r.v for r in df.select(parse_time_text("t").alias("v")).collect()]
    assert got[0] == got[1] == datetime(2026, 1, 2, 3, 4, 5)
    assert got[2] is None and got[3] is None


def test_fill_forward_then_backward(spark):
    df = bars(spark, {"open": [None, 2, None, 5, None], "high": [None] * 5})
    got = fill_forward_backward(df, ["symbol"], ["open", "high"])
    assert ordered(got, "open") == [2.0, 2.0, 2.0, 5.0, 5.0]
    assert ordered(got, "high") == [None] * 5


def test_illiquid_runs_and_segments(spark):
    df = bars(spark, {"open": [1] * 5, "close": [1, 2, 3, 4, 5], "volume": [5, 0, 0, 0, 5]})
    runs = run_lengths(with_previous_close(df, ["symbol"]), ["symbol"], idle=True, stagnant=False)
    assert [r >= 2 for r in ordered(runs, "idle_run_len")] == [False, False, True, True, False]
    seg = split_on_breaks(df, ["symbol"], jump_threshold=None, illiquid_k=2, min_segment_len=1)
    assert ordered(seg, "segment_id") == [0, 0, 1, 2, 2]


def test_stagnant_runs(spark):
    df = bars(spark, {"open": [1] * 5, "close": [1, 1, 1, 1, 2], "volume": [1] * 5})
    runs = run_lengths(with_previous_close(df, ["symbol"]), ["symbol"], idle=False, stagnant=True)
    assert [r >= 3 for r in ordered(runs, "flat_run_len")] == [False, False, True, True, False]


def test_price_jump_with_zero_previous_close(spark):
    df = bars(spark, {"open": [5, 1, 0, 0], "close": [0, 0, 0, 7], "volume": [1] * 4})
    seg = split_on_breaks(df, ["symbol"], jump_threshold=0.10, min_segment_len=1)
    assert ordered(seg, "segment_id") == [0, 1, 1, 1]


def test_atr_starts_on_second_bar(spark):
    df = bars(spark, {"high": [10, 12, 14], "low": [10, 10, 10], "close": [10, 10, 10]})
    got = with_atr(df, ["symbol"])
    assert ordered(got, "true_range")[0] is None
    atr = ordered(got, "atr")
    assert atr[0] is None and atr[1] == 2.0 and math.isclose(atr[2], 2.266667, rel_tol=1e-6)


def test_labels_with_tied_peaks(spark):
    df = bars(spark, {"high": [9, 10, 10, 9], "close": [9, 10, 9, 8]})
    got = label_reversals(with_peaks(df, ["symbol"], k=1), 3.0, 0.8)
    assert ordered(got, "label") == [0, 1, 1, 0]
    assert [round(x, 9) for x in ordered(got, "future_max_drop_pct")] == [0, 10, 20, 0]


def test_split_truncates_double_products(spark):
    df = bars(spark, {"close": list(range(90))})
    got = split_by_fractions(df, [("train", 0.7), ("val", 0.7 + 0.15)], "test")
    counts = {r.split: r["count"] for r in got.groupBy("split").count().collect()}
    assert counts == {"train": 62, "val": 14, "test": 14}


def test_chunk_starts(spark):
    df = bars(spark, {"close": list(range(10))})
    got = chunk_rows(df, 4, 3)
    assert sorted({r.window_start for r in got.collect()}) == [0, 3, 6]
    assert got.count() == 12


def test_bad_file_dropped_whole(spark):
    # Made-up kline records: the second file has one unreadable price.
    rows = [("x/1m/AUSDT.json", 0, 1_700_000_000_000, None, "1", "2", "0.5", "1.5", "10", None, None),
            ("x/1m/BUSDT.json", 0, 1_700_000_000_000, None, "1", "2", "0.5", "1.5", "10", None, None),
            ("x/1m/BUSDT.json", 1, 1_700_000_060_000, None, "abc", "2", "0.5", "1.5", "10", None, None)]
    schema = ("file_path string, rec_no bigint, open_time bigint, alt_time_ms bigint, open string, high string, "
              "low string, close string, volume string, quote_volume string, taker_buy_base_volume string")
    got = candle_bars_from_records(spark.createDataFrame(rows, schema)).collect()
    assert [r.symbol for r in got] == ["AUSDT"]
    assert got[0].amount == pytest.approx(10 * (1 + 2 + 0.5 + 1.5) / 4)


def test_robust_and_quantile_statistics(spark):
    rows = [(1, i, float(v)) for i, v in enumerate([1, 2, 3, 4, 100])]
    ctx = spark.createDataFrame(rows, "forecast_id long, pos int, v double")
    got = ctx.groupBy("forecast_id").agg(F.percentile("v", 0.5).alias("med")).first().med
    assert got == 3.0
    mad = ctx.select(F.abs(F.col("v") - 3).alias("d")).agg(F.percentile("d", 0.5)).first()[0]
    assert mad == 1.0
    paths = spark.createDataFrame([(1, s, 0, float(v), float(v), float(v), float(v), 1.0, 1.0)
                                   for s, v in enumerate([1, 2, 3, 4, 5])],
                                  "forecast_id long, sample_id int, step int, open double, high double, low double, "
                                  "close double, volume double, amount double")
    q = {r.quantile: r.close for r in fc.quantile_paths(paths, (("p10", 0.1), ("p50", 0.5), ("p90", 0.9))).collect()}
    assert q["p10"] == pytest.approx(1.4) and q["p50"] == 3 and q["p90"] == pytest.approx(4.6)


def test_logreturn_rebuild_from_zero_returns(spark):
    stats_row = {"forecast_id": 1}
    for c in ("open", "high", "low", "close", "volume", "amount"):
        stats_row[f"ret_mean_{c}"] = 0.0
        stats_row[f"ret_std_{c}"] = 1.0 - 1e-8
    stats = spark.createDataFrame([stats_row]).withColumn(
        "last", F.struct(*[F.lit(100.0).alias(c) for c in ("open", "high", "low", "close", "volume", "amount")]))
    # First open return 0.2 (clamped to 0.05), all other returns zero.
    draws = spark.createDataFrame(
        [(1, 0, s, (0.2 if s == 0 else 0.0), 0.0, 0.0, 0.0, 0.0, 0.0) for s in range(3)],
        "forecast_id long, sample_id int, step int, z_open double, z_high double, z_low double, z_close double, "
        "z_volume double, z_amount double")
    z_first = 5 * math.tanh(0.2 / 5)
    draws = draws.withColumn("z_open", F.when(F.col("step") == 0, F.lit(z_first)).otherwise(F.col("z_open")))
    got = fc.unscale_logreturn(draws, stats).collect()
    for r in got:
        for c in ("open", "high", "low", "close"):
            assert getattr(r, c) == pytest.approx(105.127110, rel=1e-6)


def test_top_p_keeps_first_token_past_mass(spark):
    logits = [(1, "s1", t, math.log(p)) for t, p in enumerate([0.5, 0.3, 0.2])]
    df = spark.createDataFrame(logits, "context_id long, head string, token int, logit double")
    kept = tk.keep_top_p(tk.ranked_candidates(df), 0.6)
    assert sorted(r.token for r in kept.collect()) == [0, 1]
    ties = spark.createDataFrame([(1, "s1", t, v) for t, v in enumerate([3.0, 2.0, 2.0, 2.0, 1.0, 2.0, 0.5])],
                                 "context_id long, head string, token int, logit double")
    top = tk.keep_top_k(tk.ranked_candidates(ties), 2)
    assert sorted(r.token for r in top.collect()) == [0, 1, 2, 3, 5]
    drawn = tk.draw_tokens(kept, 42).first().sampled_token
    assert drawn in (0, 1)


def test_sign_bit_tokens(spark):
    df = spark.createDataFrame([(1, [1.0, -1.0, 0.0, 2.0]), (2, [float("nan"), 1.0, None, 1.0])],
                               "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.s1, r.s2) for r in tk.encode(df, coarse_bits=2, fine_bits=2).collect()}
    assert got[1] == (1, 2)
    assert got[2] == (2, 2)


def kline(path, rec_no, open_time, price, volume="1"):
    """A made-up kline record with one price for the whole bar."""
    return (path, rec_no, open_time, None, None, price, price, price, price, volume, None, None, None, 1)


KLINES = ("file_path string, rec_no long, open_time long, alt_time_ms long, close_time long, open string, high string, low string, "
          "close string, volume string, quote_volume string, taker_buy_base_volume string, taker_buy_quote_volume string, trade_count long")


def test_white_space_and_missing_times_do_not_reject_a_file(spark):
    from barforge.sources.klines import candle_bars_from_records

    raw = spark.createDataFrame([kline("a/X.json", 0, 60_000, "1.5\t"), kline("a/X.json", 1, None, "2"), kline("a/X.json", 2, 120_000, "\n3 "),
                                 kline("a/Y.json", 0, 60_000, "1 2")], KLINES)
    assert [(r.symbol, r.close) for r in candle_bars_from_records(raw).orderBy("ts").collect()] == [("X", 1.5), ("X", 3.0)]


def test_appended_files_are_seen(spark, tmp_path):
    """A file added inside a partition folder changes the next result in the same session."""
    from barforge.plans.bars import candle_bars
    from barforge.plans.features import numbered_bars

    table = str(tmp_path / "kline_records.parquet")
    for day in range(2):
        rows = [kline("a/X.json", 10 * day + i, 86_400_000 * day + 60_000 * i, "1") for i in range(10)]
        spark.createDataFrame(rows, KLINES).coalesce(1).write.mode("append").parquet(f"{table}/part=1")
        assert candle_bars(spark, str(tmp_path)).count() == numbered_bars(spark, str(tmp_path)).count() == 10 * (day + 1)


def test_a_session_without_a_checkpoint_folder_gets_one(spark):
    from barforge.session import checkpoint_dir, path_exists

    class Unset:
        """The session's settings without a checkpoint folder."""

        sparkContext, _jvm, _jsc = spark.sparkContext, spark._jvm, spark._jsc

        class conf:
            get = staticmethod(lambda key, default=None: default)

    assert checkpoint_dir(Unset) == checkpoint_dir(Unset) and path_exists(spark, checkpoint_dir(Unset))


def test_models_are_compared_job_by_job(spark):
    """Two made-up jobs of one model: a long one that wins with the right direction, a short one that does neither."""
    from barforge.plans.forecasts import compare_models

    pairs = [(1, 0, 101.0, 102.0), (1, 1, 104.0, 104.0), (2, 0, 210.0, 190.0), (3, 0, 1.0, 1.0)]
    jobs = [(1, 100.0, "hv", "logreturn", "mean"), (2, 200.0, "hv", "logreturn", "mean"), (3, 0.0, "hv", "robust", "mean")]
    got = compare_models(spark.createDataFrame(pairs, "forecast_id long, step int, close double, a_close double"),
                         spark.createDataFrame(jobs, "forecast_id long, latest_close double, model string, scaling string, aggregation string"))
    rows = [tuple(r) for r in got.collect()]
    assert rows == [("hv", "logreturn", "mean", 2, pytest.approx((0.5 + 10) / 2), pytest.approx((3 + 5) / 2), 50.0, 50.0)]


def test_exact_quartiles_by_rank(spark):
    import numpy as np

    values = {"mixed": [-3.5, 0.0, 0.0, 1e-9, 2.0, 2.0, 2.0, 5.0, 1e12], "one": [4.0], "close": [1 + i / 1e7 for i in range(50)]}
    rows = [(k, v) for k, vs in values.items() for v in vs] + [("mixed", None), ("none", None)]
    got = {r.k: r["_q"] for r in exact_quartiles(spark.createDataFrame(rows, "k string, value double"), ["k"]).collect()}
    assert set(got) == set(values)
    for k, vs in values.items():
        assert got[k] == pytest.approx(np.quantile(vs, [0.25, 0.5, 0.75]), rel=1e-12)
