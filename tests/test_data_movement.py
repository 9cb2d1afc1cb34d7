"""Large tables are moved and written in few steps and files."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from barforge.operators.cleaning import exact_quartiles
from barforge.plans import bars, signals
from barforge.session import write_table


def test_a_folder_per_symbol_holds_one_file(spark, tmp_path):
    rows = spark.range(0, 4000, numPartitions=8).select(F.concat(F.lit("S"), F.col("id") % 5).alias("symbol"), "id")
    back = write_table(rows, str(tmp_path / "bars"), partition_by="symbol")
    assert sorted(r.id for r in back.collect()) == list(range(4000))
    folders = list((tmp_path / "bars").glob("symbol=*"))
    assert [len(list(f.glob("*.parquet"))) for f in folders] == [1] * 5


def test_quartiles_deal_values_out_once(spark):
    x = np.random.default_rng(3).normal(0, 5, 3000).round(1)
    values = spark.createDataFrame([("A", float(v)) for v in x] + [("B", 0.0), ("B", None), ("C", None)], "symbol string, value double")
    found = exact_quartiles(values, ["symbol"])
    got = {r.symbol: r._q for r in found.collect()}
    assert got.keys() == {"A", "B"} and got["B"] == [0.0] * 3
    np.testing.assert_allclose(got["A"], np.quantile(x, [0.25, 0.5, 0.75]))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange hashpartitioning\([^)]*\bvalue#", plan)


def test_segments_are_found_without_a_table_on_the_way(spark, monkeypatch):
    written = []
    monkeypatch.setattr(bars, "materialize", lambda df: written.append(df) or df)
    rows = spark.range(600).select(
        F.lit("A").alias("symbol"), F.timestamp_millis(F.col("id") * 60_000).alias("ts"),
        *[F.when(F.col("id") < 200, 1.0).otherwise(2.0).alias(c) for c in ("open", "close")])
    found = bars.segmented_bars(rows).groupBy("segment_id", "segment_len").count().collect()
    assert sorted(map(tuple, found)) == [(0, 200, 200), (1, 400, 400)]
    assert not written


def _tasks(rows) -> int:
    """How many tasks the rows of a result lie in."""
    return rows.select(F.spark_partition_id().alias("task")).distinct().count()


def test_gaps_of_a_source_are_filled_in_many_tasks(spark, monkeypatch):
    """One made-up file of 40,000 lines, every other without a price."""
    price = F.when(F.col("id") % 2 == 0, F.col("id").cast("double"))
    lines = spark.range(40_000).select(F.lit("a.csv").alias("file_path"), F.col("id").alias("line_no"),
                                       F.timestamp_millis(F.col("id") * 60_000).alias("ts"), *[price.alias(c) for c in bars.BAR_VALUES])
    records = lines.select("file_path", F.col("line_no").alias("rec_no"), "ts", *bars.BAR_VALUES, F.col("amount").alias("quote_volume")).limit(0)
    monkeypatch.setattr(bars, "csv_rows", lambda *_: lines)
    monkeypatch.setattr(bars, "kline_rows", lambda *_: records)
    found = bars.load_dataset(spark, "")
    assert _tasks(found) > 2
    assert found.where("open = floor(unix_millis(timestamps) / 120000) * 2").count() == 40_000


def test_evaluation_reads_bars_once(spark, sf001, monkeypatch):
    calls, read = [], signals.numbered_bars
    monkeypatch.setattr(signals, "numbered_bars", lambda *a: calls.append(a) or read(*a))
    assert signals.evaluate_reversal_classifier(spark, sf001).count() > 0
    assert len(calls) == 1
