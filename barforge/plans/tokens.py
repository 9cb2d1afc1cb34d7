"""Token jobs: encode latent vectors, codebook usage, next-token pairs, candidate filtering and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.operators import candle_codes as codes
from barforge.operators import tokens as tk
from barforge.operators.scaling import hard_clip
from barforge.operators.series import number_by_id
from barforge.operators.windows import split_by_fractions
from barforge.plans.features import HOLDOUT_TRAIN, numbered_bars
from barforge.session import job_folder, materialize, write_table
from barforge.sources.tables import read_table

TOKEN_WINDOW = 32
CANDLE_WINDOW = 512
CHANNELS = ("open", "high", "low", "close", "volume", "amount")
TOP_K = 5
TOP_P = 0.9
SEED = 42


def tokenize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coarse and fine sign-bit tokens of the first 20 components of every latent vector."""
    return tk.encode(read_table(spark, data_dir, "embeddings")).select("vec_id", "s1", "s2")


def codebook_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token head: rows, distinct codes, smoothed code entropy and mean per-bit entropy."""
    return tk.codebook_usage(tokenize_table(spark, data_dir))


def next_token_pairs(spark: SparkSession, data_dir: str, window: int = TOKEN_WINDOW) -> DataFrame:
    """Token sequences cut into windows of ``window`` rows by vec_id; each token paired with the next one."""
    tokens = tokenize_table(spark, data_dir)
    numbered = number_by_id(tokens, "vec_id")
    staged = numbered.select("s1", "s2", F.floor(F.col("rn") / window).cast("long").alias("window_no"),
                             (F.col("rn") % window).cast("int").alias("pos"))
    w = Window.partitionBy("window_no").orderBy("pos")
    pairs = staged.select("window_no", "pos", F.col("s1").alias("in_s1"), F.col("s2").alias("in_s2"),
                          F.lead("s1").over(w).alias("next_s1"), F.lead("s2").over(w).alias("next_s2"))
    return pairs.where(F.col("next_s1").isNotNull())


def filter_candidates(spark: SparkSession, data_dir: str, top_k: int = TOP_K, top_p: float = TOP_P) -> DataFrame:
    """Top-k (ties kept) and nucleus filtering of next-token scores per context and head."""
    ranked = tk.ranked_candidates(read_table(spark, data_dir, "token_logits"))
    cols = ["context_id", "head", "setting", "token", "token_rank", "prob"]
    by_k = tk.keep_top_k(ranked, top_k).withColumn("setting", F.lit(f"top_k_{top_k}")).select(*cols)
    by_p = tk.keep_top_p(ranked, top_p).withColumn("setting", F.lit(f"top_p_{top_p}")).select(*cols)
    return by_k.unionByName(by_p)


def sample_candidates(spark: SparkSession, data_dir: str, top_p: float = TOP_P, seed: int = SEED) -> DataFrame:
    """The greedy best token and a reproducible draw from the nucleus of each context and head."""
    ranked = tk.ranked_candidates(read_table(spark, data_dir, "token_logits"))
    best = ranked.where(F.col("token_rank") == 1).select("context_id", "head", F.col("token").alias("best_token"))
    drawn = tk.draw_tokens(tk.keep_top_p(ranked, top_p), seed)
    return best.join(drawn, on=["context_id", "head"], how="inner")


def token_cross_entropy(logits: DataFrame, targets: DataFrame, rise_weight: float = tk.RISE_WEIGHT) -> DataFrame:
    """Mean coarse and fine next-token cross-entropy of scored contexts against the tokens that came next.

    ``logits`` is a table shaped like ``token_logits``; ``targets`` pairs each
    (context_id, head) with its actual next token and whether the close rose.
    """
    return tk.cross_entropy(logits, targets, rise_weight)


def next_token_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-entropy of the logged next-token scores against the tokens that really came next.

    A step is rising when its scaled close lies above that of the bar before.
    Contexts whose next bar is not known yet are left out.
    """
    came = read_table(spark, data_dir, "token_targets")
    rising = (F.col("next_z_close") > F.col("z_close")).alias("rising")
    targets = came.select("context_id", F.lit("s1").alias("head"), F.col("next_s1").alias("target"), rising).unionByName(
        came.select("context_id", F.lit("s2").alias("head"), F.col("next_s2").alias("target"), rising))
    return token_cross_entropy(read_table(spark, data_dir, "token_logits"), targets)


def scaled_parts(spark: SparkSession, data_dir: str, window: int = CANDLE_WINDOW, clip: float = 5.0) -> DataFrame:
    """Bars with their holdout part and ``z``, the six channels scaled within windows of that part.

    Windows follow each other from the start of a part; the last may be shorter.
    """
    bars = split_by_fractions(numbered_bars(spark, data_dir), [("train", HOLDOUT_TRAIN)], "test")
    cut = F.floor(F.col("n").cast("double") * F.lit(HOLDOUT_TRAIN))
    at = F.when(F.col("split") == "train", F.col("rn")).otherwise(F.col("rn") - cut)
    w = Window.partitionBy("symbol", "split", "_window")
    z = [hard_clip((F.col(c) - F.avg(c).over(w)) / (F.stddev_pop(c).over(w) + F.lit(1e-5)), clip) for c in CHANNELS]
    return bars.withColumn("_window", F.floor(at / window)).select("symbol", "ts", "split", F.array(*z).alias("z"))


def tokenize_candles(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Learn one candle tokenizer on all training parts, save and load it, and tokenize the held-out bars.

    Writes ``encoder``, ``decoder`` and ``tokens``, and returns the last: two tokens a bar and the scaled bars that
    the first one and both decode to.
    """
    folder = job_folder(spark, "tokenize_candles", output_dir)
    scaled = materialize(scaled_parts(spark, data_dir))
    codes.save_codes(spark, codes.fit_codes(scaled.where(F.col("split") == "train")), folder)
    held_out = scaled.where(F.col("split") == "test").drop("split")
    return write_table(codes.tokenize(held_out, codes.load_codes(spark, folder)), f"{folder}/tokens")
