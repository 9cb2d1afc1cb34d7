"""The blocked series primitives agree with plain sequential computations."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from barforge.operators.ema import ema
from barforge.operators.series import block_window, core_rows, number_rows, running_totals, with_halo

T0 = datetime(2026, 1, 1)


def _series(spark, lengths, seed=7, step_minutes=7):
    rnd = random.Random(seed)
    rows = []
    for s, n in enumerate(lengths):
        for i in range(n):
            rows.append((f"S{s}", T0 + timedelta(minutes=step_minutes * i), rnd.uniform(1, 100)))
    rnd.shuffle(rows)
    return spark.createDataFrame(rows, "symbol string, ts timestamp, x double")


def test_number_rows_matches_row_number(spark):
    df = _series(spark, [1, 5, 700, 2500])
    got = number_rows(df, ["symbol"], ["ts"], bucket_ms=3_600_000)
    w = Window.partitionBy("symbol").orderBy("ts")
    expected = df.select("symbol", "ts", (F.row_number().over(w) - 1).alias("rn"),
                         F.count(F.lit(1)).over(Window.partitionBy("symbol")).alias("n"))
    diff = got.select("symbol", "ts", "rn", "n").exceptAll(expected)
    assert diff.count() == 0
    assert got.count() == df.count()


def test_halo_lag_and_lead_cross_blocks(spark):
    df = number_rows(_series(spark, [50, 3]), ["symbol"], ["ts"])
    halo = with_halo(df, before=2, after=3, block_rows=8)
    w = block_window(["symbol"])
    got = core_rows(halo.select("*", F.lag("x", 2).over(w).alias("a"), F.lead("x", 3).over(w).alias("b")))
    plain = Window.partitionBy("symbol").orderBy("rn")
    expected = df.select("*", F.lag("x", 2).over(plain).alias("a"), F.lead("x", 3).over(plain).alias("b"))
    cols = ["symbol", "rn", "a", "b"]
    assert got.select(*cols).exceptAll(expected.select(*cols)).count() == 0
    assert got.count() == df.count()


def test_running_totals_match_cumulative(spark):
    df = number_rows(_series(spark, [40, 9]), ["symbol"], ["ts"])
    got = running_totals(df, ["symbol"], [("cs", F.col("x"), "sum"), ("cm", F.col("x"), "max")], block_rows=4)
    rows = {(r.symbol, r.rn): (r.cs, r.cm) for r in got.collect()}
    for sym in ("S0", "S1"):
        xs = [r.x for r in df.where(F.col("symbol") == sym).orderBy("rn").collect()]
        total, top = 0.0, -math.inf
        for i, x in enumerate(xs):
            total += x
            top = max(top, x)
            cs, cm = rows[(sym, i)]
            assert math.isclose(cs, total, rel_tol=1e-12)
            assert cm == top


def _sequential_ema(xs, span):
    a = 2.0 / (span + 1.0)
    out, y = [], None
    for x in xs:
        y = x if y is None else a * x + (1 - a) * y
        out.append(y)
    return out


def test_blocked_ema_equals_recursion_at_any_block_size(spark):
    df = number_rows(_series(spark, [300, 1, 17]), ["symbol"], ["ts"])
    for block_rows in (4, 64, 2048):
        got = ema(df, ["symbol"], [("e3", F.col("x"), 3), ("e14", F.col("x"), 14), ("e200", F.col("x"), 200)],
                  block_rows=block_rows)
        rows = {(r.symbol, r.rn): r for r in got.collect()}
        for sym in ("S0", "S1", "S2"):
            xs = [r.x for r in df.where(F.col("symbol") == sym).orderBy("rn").collect()]
            for span, name in ((3, "e3"), (14, "e14"), (200, "e200")):
                for i, want in enumerate(_sequential_ema(xs, span)):
                    assert math.isclose(getattr(rows[(sym, i)], name), want, rel_tol=1e-11), (block_rows, sym, i)


def test_ema_hand_case(spark):
    df = spark.createDataFrame([("A", T0 + timedelta(minutes=i), float(v)) for i, v in enumerate([1, 2, 3])],
                               "symbol string, ts timestamp, x double")
    got = ema(number_rows(df, ["symbol"], ["ts"]), ["symbol"], [("e", F.col("x"), 3)], block_rows=2)
    assert [r.e for r in got.orderBy("rn").collect()] == [1.0, 1.5, 2.25]
