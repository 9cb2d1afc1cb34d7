"""Access to the raw tables of the candle platform, stored as Parquet in one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from barforge.session import ensure_utc

RAW_TABLES = (
    "kline_records", "candle_files", "object_events", "candle_requests", "forecast_jobs",
    "forecast_draws", "signal_scores", "training_metrics", "token_logits", "embeddings",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table; zone-less timestamps are read as UTC instants."""
    ensure_utc(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)]
    if ntz:
        df = df.withColumns({c: F.col(c).cast("timestamp") for c in ntz})
    return df


def stream_table(spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None) -> DataFrame:
    """Read one raw table as a stream of its files: one file, several whose names begin alike, or a folder of files.

    A batch takes one file, or as many as fit into ``batch_bytes``.
    """
    ensure_utc(spark)
    files = os.path.join(data_dir, f"{name}*.parquet")
    limit = ("maxBytesPerTrigger", batch_bytes) if batch_bytes else ("maxFilesPerTrigger", 1)
    return spark.readStream.schema(spark.read.parquet(files).schema).option(*limit).parquet(files)
