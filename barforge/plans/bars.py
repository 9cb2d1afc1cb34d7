"""Ingest and cleaning jobs over the raw kline dumps and candle CSV exports.

Each public function takes a session and the folder holding the raw tables
and returns one DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions.parsing import file_stem, parent_folder
from barforge.operators.cleaning import BAR_VALUES, dedup_last, fill_forward_backward, profile, resample, time_range
from barforge.operators.labels import label_reversals, with_peaks
from barforge.operators.segments import split_on_breaks
from barforge.operators.series import BLOCK, DEFAULT_BLOCK_ROWS, number_rows
from barforge.session import by_folder, checkpoint_dir, job_folder, materialize, spread, write_table
from barforge.sources.candle_csv import parse_candle_lines, read_candle_csv_files
from barforge.sources.klines import candle_bars_from_records, parse_kline_records, read_kline_json, valid_rows
from barforge.sources.tables import read_table

HOUR_MS = 3_600_000
MIN_SEGMENT = 512
BAR_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "volume", "amount", "taker_buy_volume"]
PROFILE_COLUMNS = ("open", "high", "low", "close", "volume", "amount", "taker_buy_volume")


def kline_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_kline_records(read_table(spark, data_dir, "kline_records"))


def csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_candle_lines(read_table(spark, data_dir, "candle_files"))


def candle_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bars from the kline dumps: valid files only, one row per (symbol, ts), last copy wins."""
    return candle_bars_from_records(read_table(spark, data_dir, "kline_records")).select(*BAR_COLUMNS)


def scan_candle_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report row per JSON or CSV file: rows, bad rows, verdict and time range."""
    json_rows = kline_rows(spark, data_dir).select("file_path", F.lit("json").alias("format"), "ts", "bad")
    text_rows = csv_rows(spark, data_dir).select("file_path", F.lit("csv").alias("format"), "ts", "bad")
    rows = json_rows.unionByName(text_rows)
    report = rows.groupBy("file_path", "format").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("bad").alias("bad_rows"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )
    return report.select(
        "file_path", "format", file_stem(F.col("file_path")).alias("symbol"),
        F.col("n_rows").cast("long"), F.col("bad_rows").cast("long"),
        (F.col("bad_rows") == 0).alias("valid"), "min_ts", "max_ts")


def read_candle_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed CSV candle lines; unparseable cells become NULL, every line is kept."""
    return csv_rows(spark, data_dir).select(
        "file_path", "line_no", "symbol", "ts", "open", "high", "low", "close", "volume", "amount")


def merge_valid(klines: DataFrame, lines: DataFrame) -> DataFrame:
    """Rows of valid JSON and CSV files in one layout, with their precedence key."""
    js = valid_rows(klines).select(
        "symbol", "ts", F.lit(0).alias("fmt"), F.col("file_path").alias("source_path"),
        F.col("rec_no").alias("source_row"), *BAR_VALUES[:5],
        F.col("quote_volume").alias("amount"), "taker_buy_volume")
    return js.unionByName(valid_lines(lines))


def valid_lines(lines: DataFrame) -> DataFrame:
    """Rows of valid CSV files with their precedence key."""
    return valid_rows(lines).select(
        "symbol", "ts", F.lit(1).alias("fmt"), F.col("file_path").alias("source_path"),
        F.col("line_no").alias("source_row"), *BAR_VALUES, F.lit(None).cast("double").alias("taker_buy_volume"))


def merged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the valid files of both tables."""
    return merge_valid(kline_rows(spark, data_dir), csv_rows(spark, data_dir))


def last_copies(rows: DataFrame) -> DataFrame:
    """One merged row per (symbol, ts), the last by format, path and position, with its source and copy count."""
    return dedup_last(rows, ["symbol", "ts"], ["fmt", "source_path", "source_row"],
                      list(BAR_VALUES) + ["taker_buy_volume"])


def deduped_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_copies(merged_rows(spark, data_dir))


def dedup_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge JSON and CSV bars; per (symbol, ts) keep the last by format, path and position."""
    return deduped_bars(spark, data_dir).select(
        "symbol", "ts", *BAR_VALUES, "source_path", "source_row", F.col("copies").cast("long"))


def segmented_bars(bars: DataFrame, price_jump_threshold: float = 0.10, illiquid_threshold: int | None = None,
                   stagnant_threshold: int | None = None) -> DataFrame:
    """Deduplicated bars with the number and length of the segment that each belongs to."""
    return split_on_breaks(
        number_rows(bars, ["symbol"], ["ts"]), ["symbol"], jump_threshold=price_jump_threshold,
        illiquid_k=illiquid_threshold, stagnant_k=stagnant_threshold, min_segment_len=1)


def build_clean_dataset(spark: SparkSession, data_dir: str, price_jump_threshold: float = 0.10,
                        min_segment_len: int = MIN_SEGMENT, illiquid_threshold: int | None = None,
                        stagnant_threshold: int | None = None, output_dir: str | None = None) -> DataFrame:
    """The whole cleaning job: merged, deduplicated bars of segments long enough to keep.

    Writes three tables and returns the first as read back: ``bars`` partitioned by symbol, ``files`` with the
    verdict on every input file, and ``totals`` with the copies removed and the rows written.
    """
    folder = job_folder(spark, "clean_dataset", output_dir)
    write_table(scan_candle_tree(spark, data_dir), f"{folder}/files")
    merged = materialize(deduped_bars(spark, data_dir).drop("fmt", "source_path", "source_row"))
    seg = segmented_bars(merged.drop("copies"), price_jump_threshold, illiquid_threshold, stagnant_threshold)
    bars = write_table(seg.where(F.col("segment_len") >= min_segment_len).select(
        "symbol", "ts", *BAR_VALUES, "taker_buy_volume", "segment_id"), f"{folder}/bars", partition_by="symbol")
    write_table(merged.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("duplicates_removed"),
                           F.lit(bars.count()).alias("rows_written")), f"{folder}/totals")
    return bars


def clean_dataset_report(spark: SparkSession, data_dir: str, price_jump_threshold: float = 0.10,
                         min_segment_len: int = MIN_SEGMENT) -> DataFrame:
    """Per symbol: rows read, duplicates removed, bars, segments found and kept, rows kept."""
    rows_in = merged_rows(spark, data_dir).groupBy("symbol").agg(F.count(F.lit(1)).alias("rows_in"))
    bars = materialize(deduped_bars(spark, data_dir).drop("copies", "fmt", "source_path", "source_row"))
    seg = segmented_bars(bars, price_jump_threshold)
    per_segment = seg.groupBy("symbol", "segment_id").agg(F.count(F.lit(1)).alias("len"))
    per_symbol = per_segment.groupBy("symbol").agg(
        F.sum("len").alias("bars"),
        F.count(F.lit(1)).alias("segments"),
        F.count_if(F.col("len") >= min_segment_len).alias("segments_kept"),
        F.coalesce(F.sum(F.when(F.col("len") >= min_segment_len, F.col("len"))), F.lit(0)).alias("rows_kept"),
    )
    report = rows_in.join(per_symbol, on="symbol", how="inner")
    return report.select(
        "symbol", F.col("rows_in").cast("long"), (F.col("rows_in") - F.col("bars")).cast("long").alias("duplicates_removed"),
        F.col("bars").cast("long"), F.col("segments").cast("long"), F.col("segments_kept").cast("long"),
        F.col("rows_kept").cast("long"))


def import_candle_files(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Read every kline dump (``.json``) and candle export (``.csv``) below a folder into one bar table.

    Writes ``bars``, one row per symbol and time by the rules of :func:`dedup_candles`, and ``skipped``, the files
    left out whole, each with a reason.  Returns the bars as read back.
    """
    target = job_folder(spark, "import_candle_files", output_dir)
    klines = materialize(parse_kline_records(read_kline_json(spark, folder)))
    lines = materialize(parse_candle_lines(read_candle_csv_files(spark, folder)))
    rows = klines.select("file_path", "ts", *BAR_VALUES[:5], "bad").unionByName(
        lines.select("file_path", "ts", *BAR_VALUES[:5], "bad"))
    no_price = F.greatest(*[F.col(c).isNull() for c in BAR_VALUES[:5]])
    unread = F.col("ts").isNull() & F.coalesce(*[F.col(c) for c in BAR_VALUES[:5]]).isNull()
    reason = (F.when(F.max(unread), "holds records that cannot be read").when(F.max(no_price), "unreadable price or volume")
              .otherwise("record without a time"))
    write_table(rows.where("bad").groupBy("file_path").agg(F.count(F.lit(1)).alias("bad_rows"), reason.alias("reason")),
                f"{target}/skipped")
    return write_table(last_copies(merge_valid(klines, lines)).select(
        "symbol", "ts", *BAR_VALUES, "source_path", F.col("copies").cast("long")), f"{target}/bars")


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill NULL prices and volumes within each CSV file forward in time, then backward."""
    rows = csv_rows(spark, data_dir).where(F.col("ts").isNotNull())
    numbered = number_rows(rows, ["file_path"], ["ts", "line_no"], n=None)
    filled = fill_forward_backward(numbered, ["file_path"], BAR_VALUES)
    replaced = F.lit(False)
    for c in BAR_VALUES:
        replaced = replaced | (F.col(f"_was_null_{c}") & F.col(c).isNotNull())
    return filled.select("file_path", "line_no", "ts", *BAR_VALUES, replaced.alias("filled"))


def load_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-column training table for every source: each kline folder and each candle CSV file.

    Bad numbers become NULL, rows are ordered by time, path and position, and
    every column is filled forward then backward within its source.
    """
    js = kline_rows(spark, data_dir).select(
        parent_folder("file_path").alias("source"), "file_path", F.col("rec_no").alias("row"), "ts",
        *BAR_VALUES[:5], F.col("quote_volume").alias("amount"))
    cs = csv_rows(spark, data_dir).select(
        F.col("file_path").alias("source"), "file_path", F.col("line_no").alias("row"), "ts", *BAR_VALUES)
    rows = js.unionByName(cs).where(F.col("ts").isNotNull())
    # A folder holds the bars of many symbols, so its rows are numbered by the hour.
    numbered = number_rows(rows, ["source"], ["ts", "file_path", "row"], bucket_ms=HOUR_MS, n=None)
    blocks = spread(numbered.withColumn(BLOCK, F.floor(F.col("rn") / DEFAULT_BLOCK_ROWS).cast("long")), ["source", BLOCK])
    filled = fill_forward_backward(blocks, ["source"], BAR_VALUES)
    derived = F.col("volume") * (F.col("open") + F.col("high") + F.col("low") + F.col("close")) / 4.0
    return filled.select("source", F.col("ts").alias("timestamps"), *BAR_VALUES[:5],
                         F.coalesce(F.col("amount"), derived).alias("amount"))


def filter_time_range(spark: SparkSession, data_dir: str, begin: str | None = "2026-02-01 00:00:00",
                      end: str | None = "2026-03-01 00:00:00") -> DataFrame:
    """Bars with ``begin <= ts < end`` (UTC); a bound of None is not applied."""
    return time_range(candle_bars(spark, data_dir), begin, end)


def write_candles(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the bars partitioned by symbol, replacing earlier output, and report what reads back.

    Without ``output_dir`` the table goes under the session's shared checkpoint folder.
    """
    target = output_dir or os.path.join(checkpoint_dir(spark), "candle_bars")
    table = candle_bars(spark, data_dir)
    by_folder(table, "symbol").write.mode("overwrite").partitionBy("symbol").parquet(target)
    back = spark.read.schema(table.schema).parquet(target)
    return back.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def validate_series(spark: SparkSession, data_dir: str, score_bars: int = 400, forecast_bars: int = 30) -> DataFrame:
    """Per CSV file: enough clean bars to score a reversal signal, to forecast, or neither."""
    rows = csv_rows(spark, data_dir)
    null_cells = sum((F.col(c).isNull().cast("int") for c in BAR_VALUES[:5]), F.lit(0))
    stats = rows.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_bars"), F.sum(null_cells).alias("null_cells"),
        F.count_if(F.col("ts").isNull()).alias("null_times"))
    clean = (F.col("null_cells") == 0) & (F.col("null_times") == 0)
    return stats.select(
        "file_path", F.col("n_bars").cast("long"), F.col("null_cells").cast("long"), F.col("null_times").cast("long"),
        (clean & (F.col("n_bars") >= score_bars)).alias("can_score"),
        (clean & (F.col("n_bars") >= forecast_bars)).alias("can_forecast"))


def profile_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and numeric column: counts, moments, exact quartiles and time range."""
    return profile(materialize(candle_bars(spark, data_dir)), PROFILE_COLUMNS)


def approx_profile_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`profile_candles` with sketch quartiles (bounded memory for very long series)."""
    return profile(candle_bars(spark, data_dir), PROFILE_COLUMNS, exact=False)


def resample_ohlcv(spark: SparkSession, data_dir: str, size_ms: int = HOUR_MS) -> DataFrame:
    """Bars aggregated into epoch-aligned buckets of ``size_ms`` (default one hour)."""
    out = resample(candle_bars(spark, data_dir), size_ms)
    return out.select("symbol", "ts", "open", "high", "low", "close", "volume", "amount", "taker_buy_volume",
                      F.col("n_bars").cast("long"))


def hourly_reversal_counts(spark: SparkSession, data_dir: str, k: int = 12, min_drop_pct: float = 3.0,
                           max_upside_pct: float = 0.8) -> DataFrame:
    """Per symbol: hourly bars, local tops, tops followed by a large drop, and the largest drop."""
    hourly = resample(candle_bars(spark, data_dir), HOUR_MS)
    labelled = label_reversals(with_peaks(number_rows(hourly, ["symbol"], ["ts"]), ["symbol"], k),
                               min_drop_pct, max_upside_pct)
    return labelled.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("long").alias("bars"),
        F.count_if("is_peak").cast("long").alias("peaks"),
        F.sum("label").cast("long").alias("signals"),
        F.coalesce(F.max(F.when(F.col("is_peak"), F.col("future_max_drop_pct"))), F.lit(0.0)).alias("max_drop_pct"))
