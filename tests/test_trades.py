"""Which signals get a trade when one trade per run is open at a time, against a plain loop."""

from __future__ import annotations

import random

import pytest

from barforge.operators.trades import one_at_a_time


@pytest.mark.parametrize("density", [0.02, 0.3, 1.0])
def test_trades_match_a_plain_loop(spark, density):
    # Made-up signals over 3,000 bars, so that trades reach over many block borders.
    rng = random.Random(7)
    rows = [(run, rn, rn + rng.randint(1, 12), f"s{rn}") for run in (1, 2) for rn in range(3000) if rng.random() < density]
    expected = []
    for run in (1, 2):
        last = -1
        for r in (r for r in rows if r[0] == run):
            if r[1] > last:
                expected.append(r)
                last = r[2]
    rng.shuffle(rows)
    signals = spark.createDataFrame(rows, "run_id long, entry_rn long, exit_rn long, tag string")
    got = one_at_a_time(signals, ["run_id"]).select("run_id", "entry_rn", "exit_rn", "tag").collect()
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_no_signals_give_no_trades(spark):
    empty = spark.createDataFrame([], "run_id long, entry_rn long, exit_rn long, tag string")
    assert one_at_a_time(empty, ["run_id"]).count() == 0
