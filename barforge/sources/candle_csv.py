"""Processed candle CSV exports: one header line, then one bar per line.

Exports name their time column ``timestamps``, ``timestamp`` or ``date``; the
first one present is the bar open.  Numbers are the shortest decimal text and
may use exponent notation.  Cells that do not parse become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions.parsing import file_stem, parse_number, parse_time_text, path_below

NUMBER_COLUMNS = ("open", "high", "low", "close", "volume", "amount")
TIME_TEXT_COLUMNS = ("timestamps_text", "timestamp_text", "date_text")
# Header names that can carry the bar time, in order of preference.
TIME_HEADERS = ("timestamps", "timestamp", "date")


def read_candle_csv_files(spark: SparkSession, folder: str, max_columns: int = 32) -> DataFrame:
    """Read the headed candle exports below a folder, at any depth, into the line layout of ``candle_files``.

    Every cell is read as text and columns are matched by each file's own header, whatever their order, among its
    first ``max_columns`` columns.  ``file_path`` is the path below the folder; a file is read by one task from
    front to back, so ``line_no`` grows along its lines.
    """
    cells = [f"c{i}" for i in range(max_columns)]
    lines = (spark.read.schema(", ".join(f"{c} string" for c in cells)).option("multiLine", True)
             .option("escape", '"').option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").csv(folder)
             .select(path_below(folder).alias("file_path"), F.monotonically_increasing_id().alias("line_no"),
                     F.array(*cells).alias("cells")))
    headers = lines.groupBy("file_path").agg(F.min(F.struct("line_no", "cells")).alias("_h"))
    lines = lines.join(headers, "file_path").where(F.col("line_no") > F.col("_h.line_no"))

    def cell(name: str) -> Column:
        return F.get("cells", F.array_position("_h.cells", F.lit(name)).cast("int") - 1)

    return lines.select("file_path", "line_no", *[cell(h).alias(t) for h, t in zip(TIME_HEADERS, TIME_TEXT_COLUMNS)],
                        *[cell(c).alias(c) for c in NUMBER_COLUMNS])


def parse_candle_lines(raw: DataFrame) -> DataFrame:
    """Type candle CSV lines; ``bad`` marks a line with an unreadable price or time."""
    time_text = F.coalesce(*[F.col(c) for c in TIME_TEXT_COLUMNS])
    parsed = raw.select(
        "file_path", "line_no",
        file_stem(F.col("file_path"), ("csv",)).alias("symbol"),
        parse_time_text(time_text).alias("ts"),
        *[parse_number(c).alias(c) for c in NUMBER_COLUMNS],
    )
    bad = F.col("ts").isNull()
    for c in NUMBER_COLUMNS[:5]:
        bad = bad | F.col(c).isNull()
    return parsed.withColumn("bad", bad)
