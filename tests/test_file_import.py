"""Candle files read from nested folders: good ones become bars, bad ones are reported with a reason."""

from __future__ import annotations

import json

from barforge.plans.bars import import_candle_files
from barforge.sources.klines import read_kline_json


def test_import_reports_files_left_out(spark, tmp_path):
    # Made-up files: two good ones that share a bar, and one of each kind of fault.
    bar = {"openTime": 1_700_000_000_000, "open": "1", "high": "2", "low": "1", "close": "1.5", "volume": "3"}
    files = {
        "a/b c/X.json": json.dumps([bar, {**bar, "openTime": 1_700_000_060_000}]),
        "a/cut off.json": json.dumps([bar])[:-9],
        "word%20.json": json.dumps([{**bar, "close": "n/a"}]),
        "timeless.json": json.dumps([{k: v for k, v in bar.items() if k != "openTime"}]),
        "d/X.csv": 'close,open,high,low,volume,date\n"7",1,9,1,3,2023-11-14 22:13:20\n',
    }
    for name, text in files.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    rows = import_candle_files(spark, str(tmp_path / "in"), str(tmp_path / "out")).orderBy("ts").collect()
    assert [(r.symbol, r.close, r.source_path, r.copies) for r in rows] == [
        ("X", 7.0, "d/X.csv", 2), ("X", 1.5, "a/b c/X.json", 1)]
    skipped = {r.file_path: r.reason for r in spark.read.parquet(str(tmp_path / "out" / "skipped")).collect()}
    assert skipped == {"a/cut off.json": "holds records that cannot be read",
                       "word%20.json": "unreadable price or volume", "timeless.json": "record without a time"}


def test_kline_dumps_are_read_once_whatever_the_form_of_their_times(spark, tmp_path):
    # Made-up records: times as bare numbers, as text, unreadable, and with a fraction.
    times = [1_700_000_000_000, "1700000060000", "n/a", 1_700_000_120_000.5]
    text = json.dumps([{"openTime": times[i % 4], "timestamp": i, "open": "1.50"} for i in range(4000)])
    (tmp_path / "X.json").write_text(text)

    def bytes_read():
        return sum(s.getBytesRead() for s in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics())

    before = bytes_read()
    rows = read_kline_json(spark, str(tmp_path)).orderBy("rec_no").collect()
    assert bytes_read() - before < 3 * len(text)
    assert [r.open_time for r in rows] == [1_700_000_000_000, 1_700_000_060_000, None, None] * 1000
    assert [r.alt_time_ms for r in rows] == list(range(4000))
    assert {r.open for r in rows} == {"1.50"}
