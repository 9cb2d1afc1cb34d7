"""As-of lookups, range joins of windows, whole-table numbering and the scaled training windows, by brute force."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barforge.operators.forecast import bars_up_to
from barforge.operators.series import number_by_id
from barforge.operators.windows import bars_in_windows

START = dt.datetime(2024, 1, 1, 22)


def minutes(k: float) -> dt.datetime:
    return START + dt.timedelta(minutes=k)


def test_bars_up_to_counts_ties_gaps_and_missing_times(spark):
    times = {"A": [0, 1, 1, 2, 200, 5000], "B": [7]}
    bars = spark.createDataFrame([(s, minutes(t), i) for s, ts in times.items() for i, t in enumerate(ts)],
                                 "symbol string, ts timestamp, rn long")
    asked = [(i, s, None if t is None else minutes(t)) for i, (s, t) in enumerate(
        (s, t) for s in ("A", "B", "C", None) for t in (-9000, 0, 1, 1, 1.5, 199, 200, 3000, 90000, None))]
    found = bars_up_to(bars, spark.createDataFrame(asked, "id int, symbol string, at timestamp"), "at").collect()
    assert len(found) == len(asked)
    for r in found:
        _, symbol, at = asked[r.id]
        assert r.bars_upto == sum(at is not None and minutes(t) <= at for t in times.get(symbol, [])), asked[r.id]


def test_bars_in_windows_equals_slices(spark):
    sizes = {"A": 300, "B": 1}
    bars = spark.createDataFrame([(s, i, f"{s}{i}") for s, n in sizes.items() for i in range(n)],
                                 "symbol string, rn long, name string")
    windows = [(0, "A", 0, 300), (1, "A", 63, 2), (2, "A", 64, 64), (3, "A", 290, 50), (4, "A", 5, 0), (5, "B", 0, 3),
               (6, "B", 9, 3), (7, "C", 0, 3), (8, "A", 63, 2)]
    rows = bars_in_windows(spark.createDataFrame(windows, "id int, symbol string, first long, size int"), bars,
                           F.col("first"), F.col("size")).select("id", "pos", "name").collect()
    expected = [(i, k - a, f"{s}{k}") for i, s, a, n in windows for k in range(a, min(a + n, sizes.get(s, 0)))]
    assert sorted(map(tuple, rows)) == sorted(expected)


def test_number_by_id_orders_the_whole_table(spark):
    rng = random.Random(3)
    ids = [rng.randrange(-2 ** bits, 2 ** bits) for bits in (4, 17, 33, 49, 63) for _ in range(60)]
    ids = [*dict.fromkeys([*ids, -2 ** 63, 2 ** 63 - 1, 0])]
    rows = number_by_id(spark.createDataFrame([(i,) for i in [*ids, None]], "id long"), "id").orderBy("rn").collect()
    assert [(r.rn, r.id) for r in rows] == list(enumerate(sorted(ids)))
    assert number_by_id(spark.createDataFrame([], "id long"), "id").count() == 0
