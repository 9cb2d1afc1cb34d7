"""Next-token probabilities from long contexts that back off to their beginnings.

A context lists what is known before a token, the most telling first.  Tokens
are counted after every beginning of every context.  The probability after a
beginning mixes its own shares with the probability after the next shorter one,
which weighs as much as the beginning has had different tokens (Witten and
Bell), so rare contexts lean on common ones and every token keeps a share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["model", "head"]


def beginning_counts(seen: DataFrame) -> DataFrame:
    """``model, head, context, token, n`` for every beginning of the contexts of ``seen``, the empty one included.

    ``seen`` has the same columns, ``n`` being how often the token came after the whole context.
    """
    sizes = F.explode(F.sequence(F.lit(0), F.size("context"))).alias("size")
    cut = seen.where("n > 0").select(*KEYS, "context", "token", "n", sizes).withColumn("context", F.slice("context", 1, F.col("size")))
    return cut.groupBy(*KEYS, "context", "token").agg(F.sum("n").alias("n"))


def next_token_probabilities(rows: DataFrame, counts: DataFrame, codes: int, longest: int) -> DataFrame:
    """Add ``prob``, the probability of each row's ``token`` after its ``context`` (of at most ``longest`` parts).

    ``counts`` comes from ``beginning_counts``; ``codes`` is the number of different tokens.  The tables hold one row
    per context and token, never per bar.
    """
    out = rows.withColumn("prob", F.lit(1.0 / codes))
    for size in range(longest + 1):
        own = counts.where(F.size("context") == size).withColumnRenamed("context", "_part")
        totals = own.groupBy(*KEYS, "_part").agg(F.sum("n").alias("_total"), F.count(F.lit(1)).alias("_kinds"))
        out = out.withColumn("_part", F.when(F.size("context") >= size, F.slice("context", 1, size)))
        out = out.join(totals, [*KEYS, "_part"], "left").join(own.withColumnRenamed("n", "_n"), [*KEYS, "_part", "token"], "left")
        mixed = (F.coalesce("_n", F.lit(0)) + F.col("_kinds") * F.col("prob")) / (F.col("_total") + F.col("_kinds"))
        out = out.withColumn("prob", F.coalesce(mixed, "prob")).drop("_part", "_total", "_kinds", "_n")
    return out
