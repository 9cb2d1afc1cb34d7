"""Request log of the scoring and forecasting endpoints.

Bodies are JSON objects ``{symbol, threshold?, timeframe?, pred_len?,
sample_count?, candles: [...]}``.  Values are read with an explicit schema;
type rules (a symbol must be text, prices must be numbers) are checked on the
body parsed as a semi-structured VARIANT, which keeps the original JSON types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

SIGNAL_ENDPOINT = "/api/v1/signals/short"
FORECAST_ENDPOINT = "/api/v1/forecast/timeseries"

CANDLE_SCHEMA = StructType([
    StructField("openTime", LongType()),
    StructField("timestamps", StringType()),
    StructField("open", DoubleType()),
    StructField("high", DoubleType()),
    StructField("low", DoubleType()),
    StructField("close", DoubleType()),
    StructField("volume", DoubleType()),
    StructField("takerBuyBaseAssetVolume", DoubleType()),
])
REQUEST_SCHEMA = StructType([
    StructField("symbol", StringType()),
    StructField("threshold", DoubleType()),
    StructField("timeframe", StringType()),
    StructField("pred_len", IntegerType()),
    StructField("sample_count", IntegerType()),
    StructField("candles", ArrayType(CANDLE_SCHEMA)),
])

# Limits of the two endpoints: minimum candles, threshold range, step and sample ranges.
SIGNAL_MIN_CANDLES = 400
FORECAST_MIN_CANDLES = 30
DEFAULT_THRESHOLD = 0.8
THRESHOLD_RANGE = (0.5, 0.99)
DEFAULT_PRED_LEN = 10
PRED_LEN_RANGE = (1, 60)
DEFAULT_SAMPLE_COUNT = 20
SAMPLE_COUNT_RANGE = (1, 50)

_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add ``req`` (the body under the explicit schema) and ``doc`` (the body as a VARIANT)."""
    return requests.withColumn("req", F.from_json("body", REQUEST_SCHEMA)).withColumn(
        "doc", F.try_parse_json("body"))


def _kind(v: Column) -> Column:
    """Type name of a VARIANT value; NULL when the path is missing."""
    return F.schema_of_variant(v)


def _field(doc: Column, path: str) -> Column:
    return F.try_variant_get(doc, path, "variant")


def _is_number(v: Column) -> Column:
    return F.coalesce(_kind(v).rlike(_NUMERIC_TYPES), F.lit(False))


def _present(v: Column) -> Column:
    return v.isNotNull() & ~F.coalesce(F.is_variant_null(v), F.lit(True))


def request_verdicts(parsed: DataFrame) -> DataFrame:
    """One verdict per request: ``valid`` or the first rule broken, in ``reason``."""
    doc = F.col("doc")
    is_object = F.coalesce(_kind(doc).startswith("OBJECT"), F.lit(False))
    symbol_v = _field(doc, "$.symbol")
    has_symbol = F.coalesce(_kind(symbol_v) == "STRING", F.lit(False))
    candles_v = _field(doc, "$.candles")
    has_candles = F.coalesce(_kind(candles_v).startswith("ARRAY"), F.lit(False))
    items = F.try_variant_get(doc, "$.candles", "array<variant>")

    def bad_candle(c: Column) -> Column:
        missing_number = F.lit(False)
        for name in ("open", "high", "low", "close", "volume"):
            missing_number = missing_number | ~_is_number(F.try_variant_get(c, f"$.{name}", "variant"))
        no_time = ~_present(F.try_variant_get(c, "$.openTime", "variant")) & ~_present(
            F.try_variant_get(c, "$.timestamps", "variant"))
        return missing_number | no_time

    n = F.size(items)
    threshold = F.coalesce(F.try_variant_get(doc, "$.threshold", "double"), F.lit(DEFAULT_THRESHOLD))
    pred_len = F.coalesce(F.try_variant_get(doc, "$.pred_len", "bigint"), F.lit(DEFAULT_PRED_LEN))
    samples = F.coalesce(F.try_variant_get(doc, "$.sample_count", "bigint"), F.lit(DEFAULT_SAMPLE_COUNT))
    signal = F.col("endpoint") == SIGNAL_ENDPOINT
    forecast = F.col("endpoint") == FORECAST_ENDPOINT
    reason = (F.when(~is_object, F.lit("bad_json"))
              .when(~has_symbol, F.lit("no_symbol"))
              .when(~has_candles, F.lit("no_candles"))
              .when(F.exists(items, bad_candle), F.lit("bad_candle"))
              .when(signal & (n < SIGNAL_MIN_CANDLES), F.lit("too_few_candles"))
              .when(signal & ((threshold < THRESHOLD_RANGE[0]) | (threshold > THRESHOLD_RANGE[1])),
                    F.lit("bad_threshold"))
              .when(forecast & (n < FORECAST_MIN_CANDLES), F.lit("too_few_candles"))
              .when(forecast & ((pred_len < PRED_LEN_RANGE[0]) | (pred_len > PRED_LEN_RANGE[1])),
                    F.lit("bad_pred_len"))
              .when(forecast & ((samples < SAMPLE_COUNT_RANGE[0]) | (samples > SAMPLE_COUNT_RANGE[1])),
                    F.lit("bad_sample_count")))
    return parsed.select(
        "request_id", "endpoint",
        F.when(has_symbol & is_object, F.try_variant_get(doc, "$.symbol", "string")).alias("symbol"),
        F.when(has_candles & is_object, n.cast("long")).alias("n_candles"),
        reason.isNull().alias("valid"), reason.alias("reason"))


def _request_time(text: Column) -> Column:
    cleaned = F.regexp_replace(F.regexp_replace(text, "T", " "), "Z$", "")
    return F.try_to_timestamp(cleaned, F.lit("yyyy-MM-dd HH:mm:ss"))


def unnest_candles(parsed: DataFrame) -> DataFrame:
    """One row per candle of every body that parses with a candles array.

    If any candle of a request has ``openTime`` it is the time of every candle
    (NULL where missing); otherwise the ``timestamps`` text is read as UTC.
    Taker buy volume defaults to 0.0.
    """
    req = F.col("req")
    has_open_time = F.exists(req["candles"], lambda c: c["openTime"].isNotNull())
    staged = parsed.where(req["candles"].isNotNull()).select(
        "request_id", "endpoint", req["symbol"].alias("symbol"), has_open_time.alias("_by_ms"),
        F.posexplode(req["candles"]).alias("idx", "c"))
    ts = F.when(F.col("_by_ms"), F.timestamp_millis(F.col("c.openTime"))).otherwise(_request_time(F.col("c.timestamps")))
    return staged.select(
        "request_id", "endpoint", "symbol", F.col("idx").cast("int"), ts.alias("ts"),
        *[F.col(f"c.{x}").alias(x) for x in ("open", "high", "low", "close", "volume")],
        F.coalesce(F.col("c.takerBuyBaseAssetVolume"), F.lit(0.0)).alias("taker_buy_volume"))
