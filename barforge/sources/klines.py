"""Exchange kline dumps: JSON arrays of bar records, one file per symbol and export.

A dump file is a JSON array; its symbol is the file stem.  Records carry the bar
open time in epoch milliseconds (``openTime``, or ``timestamp`` in an older
layout) and prices as decimal text.  A file with any unreadable price or time is
rejected whole, and when a symbol's history spans several overlapping exports
the later copy of a bar (greater path, then later position) wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from barforge.functions.parsing import epoch_millis_to_ts, file_stem, parse_number, path_below

PRICE_COLUMNS = ("open", "high", "low", "close", "volume")

# Fields of a kline record as exported by the exchange.  Whole numbers are read as decimals, which also takes them from
# text; to read a bare number as text, Spark opens the file again at its place.
KLINE_JSON_NUMBERS = ("openTime", "timestamp", "closeTime", "numberOfTrades")
KLINE_JSON_TEXTS = ("open", "high", "low", "close", "volume",
                    "quoteAssetVolume", "takerBuyBaseAssetVolume", "takerBuyQuoteAssetVolume")
KLINE_JSON_SCHEMA = StructType([StructField(f, DecimalType(38, 10)) for f in KLINE_JSON_NUMBERS]
                               + [StructField(f, StringType()) for f in KLINE_JSON_TEXTS])


def read_kline_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read the kline dumps below a folder, at any depth, into the record layout of ``kline_records``.

    ``file_path`` is the path below the folder.  A dump is read by one task from front to back, so ``rec_no``
    grows along its records.  A file that is no JSON array of records gives one record of NULLs.
    """
    records = (spark.read.schema(KLINE_JSON_SCHEMA).option("multiLine", True).option("recursiveFileLookup", True)
               .option("pathGlobFilter", "*.json").json(folder))

    def whole(c: str) -> Column:
        return F.when(F.col(c) % 1 == 0, F.col(c)).try_cast("long")

    return records.select(
        path_below(folder).alias("file_path"), F.monotonically_increasing_id().alias("rec_no"),
        whole("openTime").alias("open_time"), whole("timestamp").alias("alt_time_ms"), whole("closeTime").alias("close_time"),
        *PRICE_COLUMNS,
        F.col("quoteAssetVolume").alias("quote_volume"),
        F.col("takerBuyBaseAssetVolume").alias("taker_buy_base_volume"),
        F.col("takerBuyQuoteAssetVolume").alias("taker_buy_quote_volume"),
        whole("numberOfTrades").alias("trade_count"),
    )


def parse_kline_records(raw: DataFrame) -> DataFrame:
    """Type kline records; ``bad_value`` marks an unreadable price or volume, ``bad`` also a missing time."""
    parsed = raw.select(
        "file_path", "rec_no",
        file_stem(F.col("file_path"), ("json",)).alias("symbol"),
        F.coalesce(epoch_millis_to_ts("open_time"), epoch_millis_to_ts("alt_time_ms")).alias("ts"),
        *[parse_number(c).alias(c) for c in PRICE_COLUMNS],
        parse_number("quote_volume").alias("quote_volume"),
        parse_number("taker_buy_base_volume").alias("taker_buy_volume"),
    )
    bad_value = F.lit(False)
    for c in PRICE_COLUMNS:
        bad_value = bad_value | F.col(c).isNull()
    return parsed.withColumn("bad_value", bad_value).withColumn("bad", F.col("bad_value") | F.col("ts").isNull())


def valid_rows(parsed: DataFrame, flag: str = "bad") -> DataFrame:
    """Rows of files in which no row has ``flag`` set.

    The verdict is one small row per file (a partial aggregate), joined back
    as a semi join; adaptive execution broadcasts it when its measured size is
    small and shuffles it otherwise.
    """
    verdict = parsed.groupBy("file_path").agg(F.max(F.col(flag).cast("int")).alias("_bad"))
    good = verdict.where(F.col("_bad") == 0).select("file_path")
    return parsed.join(good, on="file_path", how="left_semi")


def last_copy_per_bar(rows: DataFrame, keys: tuple[str, ...], order: list[str], values: list[str]) -> DataFrame:
    """One row per key: the row greatest in ``order`` (a map-side combinable max of a struct)."""
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])).alias("_best")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + values])


def candle_bars_from_records(raw: DataFrame) -> DataFrame:
    """Typed bars, one per (symbol, ts), from valid kline files, last copy wins.

    ``amount`` is the quote volume, or ``volume * mean(o, h, l, c)`` when the
    record has none; ``taker_buy_volume`` is the taker buy base volume.  Only
    unreadable prices and volumes make a file invalid; a record without a time
    is no bar and is left out alone.
    """
    valid = valid_rows(parse_kline_records(raw), "bad_value").where("ts is not null")
    amount = F.coalesce(F.col("quote_volume"),
                        F.col("volume") * (F.col("open") + F.col("high") + F.col("low") + F.col("close")) / 4.0)
    staged = valid.withColumn("amount", amount)
    values = ["open", "high", "low", "close", "volume", "amount", "taker_buy_volume"]
    bars = last_copy_per_bar(staged, ("symbol", "ts"), ["file_path", "rec_no"], values)
    return bars.select("symbol", "ts", *values)
