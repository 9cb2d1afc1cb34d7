"""Exact deduplication that no group of copies can slow down.

Copies meet in three steps: within an input split, within a salted digest
group, and once more among the winners of the salts.  Every step groups by the
whole text, so two texts with one digest would stay apart.  A text with any
number of copies costs each task at most one row per salt and split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

SALTS = 32


def digest(text: Column) -> Column:
    """SHA-256 of a text in UTF-8 as lower-case hex; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def copy_groups(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per different text: ``text_sha256, body, keep_id, group_size``.

    ``keep_id`` is the largest ``doc_id`` of the group (null if it has none).
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("body")).select(
        "doc_id", "body", digest(F.col("body")).alias("text_sha256"), (F.spark_partition_id() % salts).alias("salt"))
    salted = rows.groupBy("text_sha256", "salt", "body").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return salted.groupBy("text_sha256", "body").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))


def mark_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """Every row of ``docs`` with the document that stands for its text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Null texts are
    equal to empty ones.  Rows that repeat a ``doc_id`` and its text count each
    towards ``group_size`` and share one verdict.  Other columns are ignored.
    Rows find their group by digest and length; texts themselves were compared
    when the groups were formed.
    """
    size = F.length("body").alias("size")
    groups = copy_groups(docs, salts).select("text_sha256", size, "keep_id", "group_size")
    rows = docs.select("doc_id", digest(F.col("text")).alias("text_sha256"),
                       F.length(F.coalesce("text", F.lit(""))).alias("size"))
    return rows.join(groups, ["text_sha256", "size"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """``docs`` with one row per different text: the one with the largest ``doc_id``.

    Of rows that also repeat the ``doc_id``, exactly one stays, by the order of
    their other columns.  A null text comes back as an empty one.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    row = F.struct("doc_id", *[F.col(f"`{c}`") for c in others])
    rows = docs.select(F.coalesce("text", F.lit("")).alias("body"), row.alias("row"),
                       (F.spark_partition_id() % salts).alias("salt"))
    rows = rows.withColumn("text_sha256", digest(F.col("body")))
    salted = rows.groupBy("text_sha256", "salt", "body").agg(F.max("row").alias("row"))
    best = salted.groupBy("text_sha256", "body").agg(F.max("row").alias("row"))
    return best.select(*[F.col("body").alias("text") if c == "text" else F.col("row").getField(c).alias(c)
                         for c in docs.columns])
