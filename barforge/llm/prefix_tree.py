"""Conversations as a tree of shared beginnings, with totals per subtree.

Two conversations share a node while their first turns are equal.  A node is
named by the smallest ``conv_id`` that passes through it and its depth, so its
ancestors are the earlier places of that conversation.

Subtree totals are rolled up in bands of a fixed number of depths.  Nodes are
exploded to their ancestors within the band only.  The tops of the bands form
a tree of their own, a band's height less deep, which is rolled up in the same
way; its completed totals are then added to the band above each top.  Depth
costs its logarithm in rounds, and a node is copied to fewer ancestors than a
band is high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from barforge.llm.shared import digest_in_order, join_totals
from barforge.operators.series import number_rows, running_totals
from barforge.session import materialize

BAND = 8
TURN_BUCKET = 4096
FIRST = -(1 << 40)
ID_RUN = 1 << 16
PREFIX = ("p0", "p1", "p2")


def _content_hashes() -> list[Column]:
    """Three 32-bit numbers that depend on a turn's place, role and text."""
    one, two = (F.xxhash64(F.lit(seed), "rn", "role", "text") for seed in (1, 2))
    return [F.shiftrightunsigned(one, 32), one.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(two, 32)]


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every beginning of every conversation: ``conv_id, depth``, its hash, and ``size`` of its last text in bytes.

    The hash of a beginning is the sum of those of its turns, so that running
    totals give it without gathering a long conversation in one task.
    """
    bucket = F.coalesce(F.floor(F.col("turn") / TURN_BUCKET), F.lit(FIRST))
    numbered = number_rows(turns, ["conv_id"], ["turn", "role", "text"], bucket=bucket, n=None)
    hashed = numbered.select("conv_id", "rn", F.octet_length("text").cast("long").alias("size"),
                             *[h.alias(f"_{p}") for p, h in zip(PREFIX, _content_hashes())])
    summed = running_totals(hashed, ["conv_id"], [(p, F.col(f"_{p}"), "sum") for p in PREFIX])
    return summed.select("conv_id", (F.col("rn") + 1).alias("depth"), "size", *PREFIX)


def _ancestors(places: DataFrame, band: int) -> DataFrame:
    """For every node the ``above`` nodes of its band, itself the last; for the top of a band (``top``) those of the band before.

    ``places`` has ``conv_id, depth, node`` for every place of every conversation.
    """
    number = F.floor(F.col("depth") / band)
    is_top = (F.col("depth") % band == 0) & (F.col("depth") > 0)
    copies = F.explode(F.when(is_top, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))).alias("top")
    placed = places.select("conv_id", "depth", "node", copies).withColumn("band", number - F.col("top").cast("long"))
    before = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    reached = placed.withColumn("above", F.collect_list("node").over(before)).where(F.col("node") == F.col("conv_id"))
    above = F.when(F.col("top"), F.slice("above", 1, band)).otherwise(F.col("above"))
    return materialize(reached.select("node", "depth", "top", (F.col("band") * band).alias("begin"), above.alias("above")))


def _spread(ancestors: DataFrame, values: DataFrame, names: list[str]) -> DataFrame:
    """Add the values of nodes to each of their ancestors."""
    reached = ancestors.join(values, ["node", "depth"]).select("begin", F.posexplode("above").alias("step", "above"), *names)
    return reached.groupBy(F.col("above").alias("node"), (F.col("begin") + F.col("step")).alias("depth")).agg(
        *[F.sum(n).alias(n) for n in names])


def subtree_totals(places: DataFrame, values: DataFrame, names: list[str], deepest: int, band: int = BAND) -> DataFrame:
    """``node, depth`` and the sums of ``names`` over each node's subtree, itself included.

    ``places`` says which ``node`` each conversation passes at each ``depth``
    (up to ``deepest``); ``values`` has one row per node.
    """
    ancestors = _ancestors(places, band)
    within = materialize(_spread(ancestors.where("not top"), values, names))
    if deepest < band:
        return within
    shallow = F.col("depth") / band
    tops = subtree_totals(places.where(F.col("depth") % band == 0).withColumn("depth", shallow.cast("long")),
                          within.where(F.col("depth") % band == 0).withColumn("depth", shallow.cast("long")), names, deepest // band, band)
    below = _spread(ancestors.where("top"), tops.withColumn("depth", F.col("depth") * band), names)
    return materialize(within.unionByName(below).groupBy("node", "depth").agg(*[F.sum(n).alias(n) for n in names]))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> DataFrame:
    """One row per node of the tree of conversations' beginnings.

    ``turns`` has ``conv_id, turn, role, text``.  Turns are taken in order of
    ``turn`` (null first; equal ones by role and text), and a null role or text
    is an empty one.  ``conversations`` may list further ``conv_id``, which
    count even if they have no turn.  Rows without a ``conv_id`` are left out;
    other columns are ignored.  No conversation at all gives no node.

    Columns: ``conv_id`` (the smallest one through the node), ``depth`` (0 for
    the root, which has no text), ``parent_conv_id``, ``n_convs`` (conversations
    through the node), ``n_children``, ``n_leaves`` (nodes without children in
    its subtree), ``saved_tokens`` (over the subtree, the bytes of each node's
    last text that need not be stored again), and ``ends_sha256`` (digest of the
    ids, in order and comma-separated, of conversations that end at the node).
    """
    filled = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    ids = filled.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long")))
    root = ids.distinct().select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("depth", "size", *PREFIX)])
    prefixes = root.unionByName(_prefixes(filled))
    lengths = prefixes.groupBy("conv_id").agg(F.max("depth").alias("length"))
    prefixes = materialize(prefixes.join(lengths, "conv_id").withColumn("ends", F.col("depth") == F.col("length")))
    keys = ["depth", *PREFIX]
    found = materialize(prefixes.groupBy(*keys).agg(
        F.min("conv_id").alias("node"), F.count(F.lit(1)).alias("n_convs"), F.count_if("ends").alias("n_ends"), F.max("size").alias("size")))
    places = materialize(join_totals(prefixes.select("conv_id", "ends", *keys), found.select(*keys, "node", "n_convs"), keys, "n_convs").select(
        "conv_id", "depth", "node", "ends"))
    values = found.select("node", "depth", F.when(F.col("n_ends") == F.col("n_convs"), 1).otherwise(0).alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"))
    deepest = found.agg(F.max("depth")).first()[0] or 0
    totals = subtree_totals(places.select("conv_id", "depth", "node"), values, ["n_leaves", "saved_tokens"], deepest, band)
    before = places.where(F.col("conv_id") == F.col("node")).select("node", "depth").join(
        places.select(F.col("conv_id").alias("node"), (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent_conv_id")), ["node", "depth"])
    children = before.groupBy(F.col("parent_conv_id").alias("node"), (F.col("depth") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("n_children"))
    ends = digest_in_order(places.where("ends").select("node", "depth", "conv_id", F.col("conv_id").cast("string").alias("id")),
                           ["node", "depth"], "conv_id", "id", ",", ID_RUN)
    key = ["node", "depth"]
    return found.select(*key, "n_convs").join(before, key, "left").join(children, key, "left").join(totals, key).join(ends, key, "left").select(
        F.col("node").alias("conv_id"), "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.col("n_leaves").cast("long"), F.col("saved_tokens").cast("long"), F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
