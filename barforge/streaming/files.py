"""Candle CSV uploads as a stream: storage notifications keep one clean bar table current.

Accepted notifications are ``OBJECT_FINALIZE`` events under the landing
prefix whose file name matches the export pattern.  Each micro-batch finds the
object versions not seen before, cleans the series they belong to anew from all
accepted files of those series, and leaves every other series alone, so the
table equals a batch cleaning whatever the order and size of the batches.

Every batch writes only folders of its own, its log last.  Readers take from
each series the newest batch in the log, so they never see half a batch, and a
batch that is repeated after a stop replaces what it wrote before.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions.parsing import file_stem
from barforge.operators.cleaning import BAR_VALUES
from barforge.plans.bars import MIN_SEGMENT, last_copies, segmented_bars, valid_lines
from barforge.session import materialize, path_exists
from barforge.sources.candle_csv import parse_candle_lines
from barforge.sources.tables import read_table, stream_table
from barforge.streaming.klines import stream_root

LANDING_PREFIX = "training-data-workflow/"
# Export file names: SYMBOL_PART then anything, ending in .csv (case matters).
EXPORT_NAME_PATTERN = r"^[A-Z0-9]+_[A-Z0-9]+.*\.csv$"
# A bar-size token such as 4h or 15m: digits then letters.
TIMEFRAME_TOKEN = r"^[0-9]+[A-Za-z]+$"


def export_symbol(base: Column) -> Column:
    """Symbol of an export name: the first token, or the first two when the second is not a bar size."""
    tokens = F.split(F.regexp_replace(base, r"\.csv$", ""), "_")
    second = F.element_at(tokens, 2)
    sym = F.when(second.rlike(TIMEFRAME_TOKEN), F.element_at(tokens, 1)).otherwise(
        F.concat_ws("_", F.element_at(tokens, 1), second))
    return F.upper(sym)


def _is_export() -> Column:
    base = F.try_element_at(F.split(F.col("object_name"), "/"), F.lit(2))
    return F.col("object_name").startswith(LANDING_PREFIX) & base.rlike(EXPORT_NAME_PATTERN)


def accepted_events(events: DataFrame) -> DataFrame:
    """Finalised objects under the landing prefix with an export file name, with their symbol."""
    base = F.element_at(F.split(F.col("object_name"), "/"), 2)
    kept = events.where((F.col("event_type") == "OBJECT_FINALIZE") & _is_export())
    return kept.withColumn("symbol", export_symbol(base)).withColumn("event_time", F.col("event_time").cast("timestamp"))


def earliest_per_version(events: DataFrame) -> DataFrame:
    first = F.min(F.struct("event_time", "event_id", "symbol")).alias("_f")
    return events.groupBy("object_name", "generation").agg(first).select(
        "object_name", "generation", "_f.event_id", "_f.event_time", "_f.symbol")


LOG_SCHEMA = "object_name string, generation bigint, event_id bigint, event_time timestamp, symbol string, n_rows bigint"
BARS_SCHEMA = "symbol string, ts timestamp, " + ", ".join(f"{c} double" for c in BAR_VALUES) + ", segment_id bigint"
REJECTED_SCHEMA = "object_name string, bad_rows bigint, reason string"
VERSION = ["object_name", "generation"]


class UploadTables:
    """Tables of one upload stream, all written by batch: the trigger log, the clean bars and the rejected files."""

    def __init__(self, root: str, lines: DataFrame):
        self.root = root
        self.checkpoint = os.path.join(root, "checkpoint")
        self.lines = lines

    def _read(self, spark: SparkSession, table: str, schema: str) -> DataFrame:
        path, schema = os.path.join(self.root, table), f"{schema}, batch bigint"
        return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)

    def _write(self, rows: DataFrame, table: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(os.path.join(self.root, table, f"batch={batch_id}"))

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Clean the series of the batch's new object versions, report rejected files, and log the notifications.

        A version that was announced before is logged without a row count and triggers nothing.
        """
        spark, series = batch.sparkSession, file_stem(F.col("object_name"), ("csv",)).alias("series")
        known = self._read(spark, "triggers", LOG_SCHEMA).where(F.col("batch") != batch_id).select(*VERSION).distinct()
        fresh = materialize(earliest_per_version(accepted_events(batch)).join(known.withColumn("seen", F.lit(True)), VERSION, "left"))
        new = fresh.where("seen is null")
        names = known.select("object_name", series).join(new.select(series).distinct(), "series", "left_semi").select("object_name")
        lines = self._lines_of(names.union(new.select("object_name")).distinct())
        counts = lines.groupBy(F.col("file_path").alias("object_name")).agg(
            F.count_distinct("line_no").alias("lines"), F.count_if("bad").alias("bad_rows"))
        counts = materialize(new.select("object_name").distinct().join(counts, "object_name", "left").fillna(0))
        self._write(self._clean(lines), "bars", batch_id)
        reason = F.when(F.col("lines") == 0, "no candle lines").when(F.col("bad_rows") > 0, "unreadable price, volume or time")
        other = batch.where((F.col("event_type") == "OBJECT_FINALIZE") & ~F.coalesce(_is_export(), F.lit(False))).select(
            "object_name", F.lit(0).cast("long").alias("bad_rows"), F.lit("not a candle export").alias("reason")).distinct()
        self._write(counts.select("object_name", "bad_rows", reason.alias("reason")).where("reason is not null").unionByName(other),
                    "rejected", batch_id)
        logged = fresh.join(counts, "object_name", "left").select(
            *VERSION, "event_id", "event_time", "symbol", F.when(F.col("seen").isNull(), F.col("lines")).alias("n_rows"))
        self._write(logged, "triggers", batch_id)

    def _lines_of(self, names: DataFrame) -> DataFrame:
        """Typed lines of some files; the range of their paths lets the scan skip the rest of the table."""
        names = materialize(names.withColumnRenamed("object_name", "file_path"))
        first, last = names.agg(F.min("file_path"), F.max("file_path")).first()
        near = self.lines.where(F.col("file_path").between(F.lit(first), F.lit(last)))
        return materialize(parse_candle_lines(near.join(names, "file_path", "left_semi")))

    def _clean(self, lines: DataFrame) -> DataFrame:
        bars = last_copies(valid_lines(lines)).drop("fmt", "source_path", "source_row", "copies")
        return segmented_bars(bars).where(F.col("segment_len") >= MIN_SEGMENT).select("symbol", "ts", *BAR_VALUES, "segment_id")

    def triggers(self, spark: SparkSession) -> DataFrame:
        """One row per object version, from its earliest notification, with its line count."""
        first = F.min(F.struct("event_time", "event_id", "symbol")).alias("first")
        rows = self._read(spark, "triggers", LOG_SCHEMA).groupBy(*VERSION).agg(first, F.max("n_rows").alias("n_rows"))
        return rows.select(*VERSION, "first.event_id", "first.event_time", "first.symbol", "n_rows")

    def bars(self, spark: SparkSession) -> DataFrame:
        """The clean bars of all accepted uploads."""
        newest = self._read(spark, "triggers", LOG_SCHEMA).where("n_rows is not null").groupBy(
            file_stem(F.col("object_name"), ("csv",)).alias("symbol")).agg(F.max("batch").alias("batch"))
        return self._read(spark, "bars", BARS_SCHEMA).join(newest, ["symbol", "batch"], "left_semi").drop("batch")

    def rejected(self, spark: SparkSession) -> DataFrame:
        """Uploads that gave no bars, each with a reason, as of their last notification."""
        rows = self._read(spark, "rejected", REJECTED_SCHEMA)
        return rows.groupBy("object_name").agg(F.max_by(F.struct("bad_rows", "reason"), "batch").alias("r")).select("object_name", "r.*")


def run_upload_stream(spark: SparkSession, events_dir: str, lines: DataFrame, root: str) -> UploadTables:
    """Process the notifications in ``events_dir`` not yet seen by the checkpoint, then stop.  ``lines`` holds the files' lines."""
    tables = UploadTables(root, lines)
    stream = stream_table(spark, events_dir, "object_events")
    query = (stream.writeStream.foreachBatch(tables.merge_batch).option("checkpointLocation", tables.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return tables


def _upload_tables(spark: SparkSession, data_dir: str) -> UploadTables:
    return run_upload_stream(spark, data_dir, read_table(spark, data_dir, "candle_files"), stream_root(spark, data_dir, "uploads"))


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per accepted candle CSV object version, from its earliest notification, with its line count."""
    return _upload_tables(spark, data_dir).triggers(spark)


def stream_clean_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars of all candle CSV uploads announced so far, brought up to date by each new one."""
    return _upload_tables(spark, data_dir).bars(spark)
