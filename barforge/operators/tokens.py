"""Binary token codes of latent vectors and next-token candidate filtering and sampling.

A latent vector becomes two tokens by the signs of its components: component
``i`` sets bit ``i`` when positive, bits are packed least significant first,
the first ``coarse_bits`` form the coarse token ``s1`` and the rest the fine
token ``s2``.  Scaling a vector to unit length changes no sign, so no
normalisation is needed to encode.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.operators.windows import md5_u64

CODE_BITS = 10
ENTROPY_EPS = 1e-4


def sign_bit(arr: Column, i: int) -> Column:
    """1 when component ``i`` (0-based) is positive; zero, NULL and NaN give 0."""
    v = F.element_at(arr, i + 1).cast("double")
    return F.when(v.isNotNull() & ~F.isnan(v) & (v > 0), F.lit(1)).otherwise(F.lit(0))


def pack_bits(arr: Column, first: int, count: int) -> Column:
    """Bits ``first .. first+count-1`` packed least significant first."""
    total = F.lit(0)
    for k in range(count):
        total = total + sign_bit(arr, first + k) * F.lit(1 << k)
    return total.cast("int")


def encode(latents: DataFrame, vector: str = "embedding", coarse_bits: int = CODE_BITS,
           fine_bits: int = CODE_BITS) -> DataFrame:
    """Add ``s1`` and ``s2`` from the first ``coarse_bits + fine_bits`` components; shorter vectors are dropped."""
    d = coarse_bits + fine_bits
    arr = F.col(vector)
    kept = latents.where(arr.isNotNull() & (F.size(arr) >= d))
    return kept.withColumn("s1", pack_bits(arr, 0, coarse_bits)).withColumn("s2", pack_bits(arr, coarse_bits, fine_bits))


def decode(code: Column, bits: int, dims: int) -> Column:
    """The unit-length sign vector of a code: ``+-1/sqrt(dims)`` per bit."""
    unit = 1.0 / math.sqrt(dims)
    return F.array(*[F.when(F.shiftright(code, k) % 2 == 1, F.lit(unit)).otherwise(F.lit(-unit)) for k in range(bits)])


def codebook_usage(tokens: DataFrame, bits: int = CODE_BITS, eps: float = ENTROPY_EPS) -> DataFrame:
    """Per head: rows, distinct codes, smoothed code entropy over all ``2^bits`` codes and mean bit entropy."""
    heads = tokens.select(F.explode(F.array(
        F.struct(F.lit("s1").alias("head"), F.col("s1").alias("code")),
        F.struct(F.lit("s2").alias("head"), F.col("s2").alias("code")))).alias("t")).select("t.*")
    counts = heads.groupBy("head", "code").agg(F.count(F.lit(1)).alias("c"))
    a = F.col("c") + F.lit(eps)
    per_head = counts.groupBy("head").agg(
        F.sum("c").alias("n"), F.count(F.lit(1)).alias("distinct_codes"), F.sum(a * F.log(a)).alias("_sal"),
        *[F.sum(F.when(F.shiftright("code", k) % 2 == 1, F.col("c")).otherwise(F.lit(0))).alias(f"_b{k}")
          for k in range(bits)])
    size = float(1 << bits)
    z = F.col("n") + F.lit(size * eps)
    unused = F.lit(size) - F.col("distinct_codes")
    sal = F.col("_sal") + unused * F.lit(eps * math.log(eps))
    entropy = F.log(z) - sal / z

    def plogp(x: Column) -> Column:
        return F.when(x > 0, x * F.log(x)).otherwise(F.lit(0.0))

    def h(share: Column) -> Column:
        return -(plogp(share) + plogp(1 - share))

    bit_h = sum((h(F.col(f"_b{k}") / F.col("n")) for k in range(bits)), F.lit(0.0)) / bits
    return per_head.select("head", F.col("n").cast("long"), F.col("distinct_codes").cast("long"),
                           entropy.alias("code_entropy"), bit_h.alias("bit_entropy_mean"))


def ranked_candidates(logits: DataFrame, temperature: float = 1.0) -> DataFrame:
    """Per (context, head): softmax probability, rank by (logit desc, token asc) and mass of earlier tokens."""
    group = ["context_id", "head"]
    scaled = F.col("logit").cast("double") / F.lit(temperature)
    staged = logits.withColumn("_x", scaled)
    whole = Window.partitionBy(*group)
    ordered = Window.partitionBy(*group).orderBy(F.desc("_x"), F.asc("token"))
    staged = staged.withColumn("_e", F.exp(F.col("_x") - F.max("_x").over(whole)))
    staged = staged.withColumn("prob", F.col("_e") / F.sum("_e").over(whole))
    staged = staged.withColumn("token_rank", F.row_number().over(ordered).cast("int"))
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    return staged.withColumn("mass_before", F.coalesce(F.sum("prob").over(before), F.lit(0.0)))


def keep_top_k(ranked: DataFrame, k: int) -> DataFrame:
    """Tokens whose logit is at least the k-th largest (repeated values counted); ties all kept."""
    kth = F.max(F.when(F.col("token_rank") == k, F.col("_x"))).over(Window.partitionBy("context_id", "head"))
    staged = ranked.withColumn("_kth", kth)
    return staged.where(F.col("_kth").isNull() | (F.col("_x") >= F.col("_kth"))).drop("_kth")


def keep_top_p(ranked: DataFrame, p: float) -> DataFrame:
    """Tokens in rank order up to and including the first one past mass ``p``."""
    return ranked.where((F.col("token_rank") == 1) | (F.col("mass_before") <= F.lit(p)))


def draw_tokens(kept: DataFrame, seed: int) -> DataFrame:
    """One token per (context, head) drawn with probability proportional to ``prob`` among kept tokens.

    The uniform number comes from a hash of (seed, context, head), so the draw
    repeats exactly whatever the partitioning.
    """
    group = ["context_id", "head"]
    ordered = Window.partitionBy(*group).orderBy("token_rank")
    staged = kept.withColumn("_cum", F.sum("prob").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    staged = staged.withColumn("_total", F.sum("prob").over(Window.partitionBy(*group)))
    u = md5_u64(F.lit(seed), F.col("context_id"), F.col("head")).cast("double") / F.lit(2.0 ** 64)
    staged = staged.withColumn("_target", u * F.col("_total"))
    staged = staged.withColumn("_last", F.col("token_rank") == F.max("token_rank").over(Window.partitionBy(*group)))
    hit = staged.where((F.col("_cum") >= F.col("_target")) | F.col("_last"))
    return hit.groupBy(*group).agg(F.min_by("token", "token_rank").alias("sampled_token"))


RISE_WEIGHT = 2.5
WEIGHT_EPS = 1e-8


def cross_entropy(logits: DataFrame, targets: DataFrame, rise_weight: float = RISE_WEIGHT) -> DataFrame:
    """Mean next-token cross-entropy of the coarse and fine heads, plain and weighted toward rising closes.

    ``logits`` holds (context_id, head, token, logit) with head ``s1`` (coarse)
    or ``s2`` (fine); repeated copies of a row count once.  ``targets`` holds
    (context_id, head, target, rising): the token that actually came next and
    whether the scaled close rose at that step.  Contexts without a target, or
    whose target has no score, are padding and left out.

    Per (context, head) the scores are gathered into one set (at most one entry
    per token, so a bounded group) and reduced to a stable log-sum-exp; the
    loss of a context is ``logsumexp - logit[target]``.  The weighted mean gives
    ``rise_weight`` to rising steps and divides by the weight sum plus 1e-8.
    The result is one row: contexts scored, the two heads' plain and weighted
    means, and their averages ``loss`` and ``weighted_loss``.
    """
    group = ["context_id", "head"]
    scores = logits.groupBy(*group).agg(F.collect_set(F.struct(
        F.col("token").cast("int").alias("token"), F.col("logit").cast("double").alias("logit"))).alias("scores"))
    scores = scores.withColumn("_top", F.array_max(F.transform("scores", lambda s: s["logit"])))
    total = F.aggregate("scores", F.lit(0.0), lambda acc, s: acc + F.exp(s["logit"] - F.col("_top")))
    scored = scores.join(targets.select(*group, F.col("target").cast("int").alias("target"), "rising"),
                         on=group, how="inner")
    hit = F.element_at(F.filter("scores", lambda s: s["token"] == F.col("target")), 1)["logit"]
    per = scored.select(*group, (F.col("_top") + F.log(total) - hit).alias("ce"),
                        F.when(F.col("rising"), F.lit(rise_weight)).otherwise(F.lit(1.0)).alias("w"))
    per = per.where(F.col("ce").isNotNull())

    def head_stats(head: str, name: str) -> list:
        on = F.col("head") == head
        ce = F.when(on, F.col("ce"))
        w = F.when(on, F.col("w"))
        return [F.avg(ce).alias(f"ce_{name}"),
                (F.sum(w * F.col("ce")) / (F.sum(w) + F.lit(WEIGHT_EPS))).alias(f"weighted_{name}")]

    out = per.agg(F.countDistinct("context_id").alias("contexts"), *head_stats("s1", "coarse"), *head_stats("s2", "fine"))
    return out.select("contexts", "ce_coarse", "ce_fine", ((F.col("ce_coarse") + F.col("ce_fine")) / 2).alias("loss"),
                      "weighted_coarse", "weighted_fine",
                      ((F.col("weighted_coarse") + F.col("weighted_fine")) / 2).alias("weighted_loss"))
