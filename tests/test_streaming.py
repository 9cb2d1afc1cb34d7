"""Streams equal their batch jobs, including a stop and restart from the checkpoint."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq
from barforge.sources.tables import read_table, table_path
from barforge.streaming.files import run_upload_stream


def _write_parts(source: str, target: str, parts: int, which: range) -> None:
    """Write some of ``parts`` interleaved slices of the kline records as single files.

    Records of one export file are spread over all slices, so later slices
    bring late records and later copies of bars.
    """
    table = pq.read_table(table_path(source, "kline_records"))
    for i in which:
        rows = [j for j in range(table.num_rows) if j % parts == i]
        pq.write_table(table.take(rows), os.path.join(target, f"kline_records_part{i:02d}.parquet"))


def test_upload_triggers_fire_once_per_version(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    root, lines = tempfile.mkdtemp(prefix="upload-root-"), read_table(spark, source, "candle_files")
    first = run_upload_stream(spark, source, lines, root).triggers(spark).collect()
    second = run_upload_stream(spark, source, lines, root).triggers(spark).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    names = [r.object_name for r in first]
    assert len(names) == len(set((r.object_name, r.generation) for r in first))
    assert all(n.startswith("training-data-workflow/") and n.endswith(".csv") for n in names)


# Made-up uploads: (name, first minute, bars, line that cannot be read, minute of a price jump).
UPLOADS = [("AA_USDT_1m.csv", 0, 600, None, None), ("BB_USDT_1m.csv", 0, 1300, None, 700), ("CC_USDT_1m.csv", 0, 700, 5, None),
           ("DD_USDT.csv/AA_USDT_1m.csv", 500, 600, None, None), ("EE_USDT_1m.csv", 0, 100, None, None), ("notes.csv", 0, 600, None, None)]


def _upload_lines(spark):
    rows = []
    for name, start, bars, bad, jump in UPLOADS:
        for i in range(bars):
            price = str(100 + (start + i) % 7 + (50 if jump and i >= jump else 0))
            time = str(pd.Timestamp("2026-01-01") + pd.Timedelta(minutes=start + i))
            rows.append((f"training-data-workflow/{name}", i, time, None, None, "abc" if i == bad else price, price, price, price, "1", str(start)))
    return spark.createDataFrame(rows, "file_path string, line_no long, timestamps_text string, timestamp_text string, date_text string, "
                                       "open string, high string, low string, close string, volume string, amount string")


def test_clean_uploads_equal_a_batch_cleaning_in_any_order(spark):
    """Notifications arrive forwards and backwards, one of them twice, with a restart in between."""
    lines = _upload_lines(spark)
    events = pd.DataFrame([(k, pd.Timestamp("2026-02-01") + pd.Timedelta(minutes=k), "landing", f"training-data-workflow/{name}", kind, k % 7, 1)
                           for k, (name, kind) in enumerate([(u[0], "OBJECT_FINALIZE") for u in UPLOADS] + [("AA_USDT_1m.csv", "OBJECT_DELETE")])],
                          columns=["event_id", "event_time", "bucket", "object_name", "event_type", "generation", "size_bytes"])
    want = {("AA_USDT_1m", 0): 1100, ("BB_USDT_1m", 0): 700, ("BB_USDT_1m", 1): 600}
    results = []
    for order in (events, events.iloc[::-1]):
        live, root = tempfile.mkdtemp(prefix="upload-live-"), tempfile.mkdtemp(prefix="upload-root-")
        for part, rows in enumerate((order.iloc[:3], pd.concat([order.iloc[3:], order.iloc[:1]]))):
            rows.to_parquet(os.path.join(live, f"object_events_{part}.parquet"), coerce_timestamps="us")
            tables = run_upload_stream(spark, live, lines, root)
        bars = tables.bars(spark).toPandas().sort_values(["symbol", "ts"]).reset_index(drop=True)
        assert bars.groupby(["symbol", "segment_id"]).size().to_dict() == want
        assert not bars.duplicated(["symbol", "ts"]).any()
        # Of bars in both files the copy from the later path stays.
        assert (bars[(bars.symbol == "AA_USDT_1m") & (bars.ts >= "2026-01-01 08:20")].amount == 500).all()
        reasons = {r.object_name.split("/", 1)[1]: r.reason for r in tables.rejected(spark).collect()}
        assert reasons == {"CC_USDT_1m.csv": "unreadable price, volume or time", "notes.csv": "not a candle export"}
        results.append(bars)
    pd.testing.assert_frame_equal(*results)


def _as_folders(spark, source, *names):
    """A copy of tables, each as a folder of files."""
    live = tempfile.mkdtemp(prefix="stream-folders-")
    for name in names:
        read_table(spark, source, name).repartition(3).write.parquet(table_path(live, name))
    return live


def test_upload_stream_reads_tables_stored_as_folders(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    live = _as_folders(spark, source, "object_events", "candle_files")
    found = [run_upload_stream(spark, folder, read_table(spark, folder, "candle_files"), tempfile.mkdtemp(prefix="upload-root-"))
             for folder in (source, live)]
    bars = [sorted(map(tuple, t.bars(spark).collect())) for t in found]
    assert bars[0] == bars[1]
    triggers = [sorted(map(tuple, t.triggers(spark).collect())) for t in found]
    assert triggers[0] == triggers[1] != []
