"""Spark-trainable model stand-ins: a sign-bit bar tokenizer and a token transition model.

They fill the roles of the neural tokenizer and token predictor with models
that MLlib and Spark SQL can fit on partitioned data:

* tokenizer: per-bar log changes of six channels, standardised, projected by
  PCA; the signs of the first components are the coarse token bits and the
  signs of the next ones the fine token bits.  Decoding a token pair returns
  the mean standardised bar of that code.
* token model: add-one smoothed transition counts, ``P(s1 | previous s1)`` and
  ``P(s2 | previous s1, s1)``; a table of at most ``2^(3*bits)`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.operators.series import block_window, core_rows, with_halo

TOKEN_CHANNELS = ("open", "high", "low", "close", "volume", "amount")
COARSE_BITS = 3
FINE_BITS = 3


def bar_changes(numbered: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Per bar after the first: log change of o, h, l, c against the previous close and of volumes."""
    halo = with_halo(numbered, before=1, after=0)
    w = block_window(keys)
    staged = core_rows(halo.select("*", F.lag("close").over(w).alias("_pc"), F.lag("volume").over(w).alias("_pv"),
                                   F.lag("amount").over(w).alias("_pa")))
    staged = staged.where(F.col("_pc").isNotNull() & (F.col("_pc") > 0))

    def ratio(x: Column, ref: Column) -> Column:
        return F.log(F.greatest(x, F.lit(1e-12)) / ref)

    return staged.select(
        *keys, "rn", "ts",
        *[ratio(F.col(c), F.col("_pc")).alias(f"d_{c}") for c in ("open", "high", "low", "close")],
        (F.log1p(F.greatest(F.col("volume"), F.lit(0.0))) - F.log1p(F.greatest(F.col("_pv"), F.lit(0.0)))).alias("d_volume"),
        (F.log1p(F.greatest(F.col("amount"), F.lit(0.0))) - F.log1p(F.greatest(F.col("_pa"), F.lit(0.0)))).alias("d_amount"))


def fit_tokenizer(changes: DataFrame, coarse_bits: int = COARSE_BITS, fine_bits: int = FINE_BITS) -> PipelineModel:
    """Standardise the six log changes and fit a PCA with ``coarse_bits + fine_bits`` components."""
    stages = [VectorAssembler(inputCols=[f"d_{c}" for c in TOKEN_CHANNELS], outputCol="_raw", handleInvalid="skip"),
              StandardScaler(inputCol="_raw", outputCol="_std", withMean=True, withStd=True),
              PCA(k=coarse_bits + fine_bits, inputCol="_std", outputCol="_pc")]
    return Pipeline(stages=stages).fit(changes)


def encode_bars(model: PipelineModel, changes: DataFrame, coarse_bits: int = COARSE_BITS,
                fine_bits: int = FINE_BITS) -> DataFrame:
    """Add ``s1``/``s2`` (component signs, least significant bit first) and ``z`` (standardised bar).

    Bars with an unknown change are left out.  The model is applied as arithmetic on columns, which Spark compiles; as
    vectors, every bar would pass through several functions.
    """
    _, scaler, pca = model.stages
    changed = [F.col(f"d_{c}") for c in TOKEN_CHANNELS]
    known = reduce(Column.__and__, [d.isNotNull() & ~F.isnan(d) for d in changed])
    scaled = [(d - F.lit(float(mean))) * F.lit(1.0 / float(std) if std else 0.0) for d, mean, std in zip(changed, scaler.mean, scaler.std)]
    out = changes.where(known).withColumn("z", F.array(*scaled))
    weights = pca.pc.toArray()

    def pack(first: int, count: int) -> Column:
        total = F.lit(0)
        for k in range(count):
            component = reduce(Column.__add__, [F.col("z")[i] * F.lit(float(w)) for i, w in enumerate(weights[:, first + k])])
            total = total + F.when(component > 0, F.lit(1 << k)).otherwise(F.lit(0))
        return total.cast("int")

    return out.select(*changes.columns, pack(0, coarse_bits).alias("s1"), pack(coarse_bits, fine_bits).alias("s2"), "z")


def codebook(tokens: DataFrame) -> DataFrame:
    """Decoder table: per (s1, s2) the number of bars and their mean standardised bar."""
    dims = len(TOKEN_CHANNELS)
    agg = tokens.groupBy("s1", "s2").agg(F.count(F.lit(1)).alias("n"),
                                         *[F.avg(F.col("z")[i]).alias(f"m{i}") for i in range(dims)])
    return agg.select("s1", "s2", F.col("n").cast("long"), F.array(*[F.col(f"m{i}") for i in range(dims)]).alias("mean_bar"))


def token_pairs(tokens: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Every bar with ``prev_s1``, the coarse token of the bar right before it, null where there is none."""
    w = block_window(keys)
    before = F.when(F.lag("rn").over(w) == F.col("rn") - 1, F.lag("s1").over(w))
    return core_rows(with_halo(tokens, before=1, after=0).select("*", before.alias("prev_s1")))


def transition_model(tokens: DataFrame, keys: Sequence[str] = ("symbol",), coarse_bits: int = COARSE_BITS,
                     fine_bits: int = FINE_BITS) -> DataFrame:
    """Add-one smoothed next-token probabilities within each series.

    Rows: ``head`` 's1' with context = previous s1; ``head`` 's2' with context =
    previous s1 * 2^coarse_bits + s1.  Every context and token of the code
    space appears, so unseen transitions keep a non-zero probability.
    """
    pairs = token_pairs(tokens, keys).where(F.col("prev_s1").isNotNull())
    n1, n2 = 1 << coarse_bits, 1 << fine_bits
    coarse = pairs.groupBy(F.col("prev_s1").alias("context"), F.col("s1").alias("token")).count()
    fine = pairs.groupBy((F.col("prev_s1") * n1 + F.col("s1")).alias("context"), F.col("s2").alias("token")).count()
    spark = tokens.sparkSession
    space1 = (spark.range(n1 * n1).select((F.col("id") / n1).cast("int").alias("context"),
                                           (F.col("id") % n1).cast("int").alias("token")))
    space2 = (spark.range(n1 * n1 * n2).select((F.col("id") / n2).cast("int").alias("context"),
                                                (F.col("id") % n2).cast("int").alias("token")))

    def smooth(space: DataFrame, counts: DataFrame, head: str, size: int) -> DataFrame:
        joined = space.join(counts, on=["context", "token"], how="left").fillna(0, ["count"])
        totals = joined.groupBy("context").agg(F.sum("count").alias("_t"))
        out = joined.join(totals, on="context")
        return out.select(F.lit(head).alias("head"), "context", "token", F.col("count").cast("long"),
                          ((F.col("count") + 1) / (F.col("_t") + size)).alias("prob"))

    return smooth(space1, coarse, "s1", n1).unionByName(smooth(space2, fine, "s2", n2))
