"""Mix sources to target weights in blocks of a fixed number of words.

The documents of a source are laid end to end and cut into blocks.  Output
shards of a fixed number of slots draw how many blocks each source gives them
(whole expected counts first, the rest multinomially); the slots of a source,
numbered over all shards, are mapped to its blocks by one pseudorandom
permutation per pass, and slots and blocks are joined by index.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from barforge.session import expanding, materialize

SPACES = r"\x20\x09-\x0D"
WEIGHTS = (5.0, 2.0, 1.0)
ROUNDS = 12
ROW = "_row_number"


@dataclass(frozen=True)
class Mix:
    """How to mix: weights go round the sources in code point order, null last."""

    weights: tuple[float, ...] = WEIGHTS
    max_passes: int = 3
    block_words: int = 128
    shard_slots: int = 65536
    seed: int = 7


def word_count(text: Column) -> Column:
    """Number of runs of non-space characters; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACES}]+")).cast("long"), F.lit(0).cast("long"))


def targets(sizes: list[int], weights: list[float], max_passes: int) -> list[float]:
    """Share out the sum of ``sizes`` by ``weights``, none above ``max_passes`` times its size.

    What a full source cannot take goes to the others by weight, until none is
    above.
    """
    left, open_weight, out = float(sum(sizes)), float(sum(weights)), [0.0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: sizes[i] / weights[i]):
        out[i] = min(float(max_passes * sizes[i]), left * weights[i] / open_weight)
        left, open_weight = left - out[i], open_weight - weights[i]
    return out


def _laid_out(docs: DataFrame, mix: Mix, key: str) -> DataFrame:
    """Documents with the place of their first word in their source (``begin``).

    Running sums go over ranges of ``doc_id`` first and over the few rows per
    range after, so that no task holds a source.
    """
    sized = docs.select("doc_id", F.col(key).alias("key"), "source", word_count(F.col("text")).alias("size"))
    part = F.pmod(F.xxhash64(F.coalesce("doc_id", "key")), F.lit(4096)).alias("part")
    sized = materialize(sized.select("*", part))
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source", "part", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("part_begin"))
    inside = Window.partitionBy("source", "part").orderBy("doc_id", "size", "key").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("offset", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    return placed.alias("d").join(parts.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.part") == F.col("p.part"))).select(
        F.col("key").alias(key), *(["doc_id"] if key != "doc_id" else []), "d.source", "size", (F.col("part_begin") + F.col("offset")).alias("begin"))


def source_targets(spark: SparkSession, sized: DataFrame, mix: Mix) -> DataFrame:
    """One row per source: ``source, number, source_size, target, blocks``.

    Totals per source are added up on the cluster; only these totals, one row
    for each source that the mix weighs, reach the driver.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("words")).collect()
    totals.sort(key=lambda r: (r.source is None, (r.source or "").encode()))
    sizes = [r.words for r in totals]
    weights = [mix.weights[i % len(mix.weights)] for i in range(len(totals))]
    rows = [(r.source, i, r.words, t, -(-r.words // mix.block_words))
            for i, (r, t) in enumerate(zip(totals, targets(sizes, weights, mix.max_passes)))]
    return spark.createDataFrame(rows, StructType([
        StructField("source", StringType()), StructField("number", LongType()), StructField("source_size", LongType()),
        StructField("target", DoubleType()), StructField("blocks", LongType())]))


def _unit(seed: int, *keys: Column) -> Column:
    """A pseudorandom number in [0, 1) fixed by the keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) * F.lit(2.0 ** -53)


def permuted(slot: Column, blocks: Column, *keys: Column) -> Column:
    """Place of ``slot`` under a keyed permutation of ``0 .. blocks - 1``.

    Swap-or-not shuffle: in each round an element and its mirror around a round
    key trade places if a hash of the pair says so, which is a permutation of
    any number of elements.
    """
    def trade(x: Column, r: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(F.lit("mirror"), r, *keys), blocks) - x, blocks)
        return F.when(F.pmod(F.xxhash64(F.greatest(x, mirror), r, *keys), F.lit(2)) == 0, mirror).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), slot.cast("long"), trade)


def drawn_blocks(spark: SparkSession, sources: DataFrame, mix: Mix) -> DataFrame:
    """Blocks in the mix: ``shard, number, pass, block``, one row per filled slot."""
    known = [r for r in sources.orderBy("number").collect() if r.blocks]
    expected = [r.target / r.source_size * r.blocks for r in known]
    slots = round(sum(expected))
    if not slots:
        return spark.createDataFrame([], "shard long, number long, pass long, block long")
    shares = [e / sum(expected) for e in expected]
    shards = -(-slots // mix.shard_slots)
    last = slots - (shards - 1) * mix.shard_slots

    def counts(size: int) -> tuple[list[int], int, list[float]]:
        whole = [int(size * s) for s in shares]
        rest = size - sum(whole)
        edges, edge = [], 0.0
        for s, w in zip(shares, whole):
            edge += (size * s - w) / max(rest, 1)
            edges.append(edge)
        return whole, rest, edges

    def of_shards(first: int, end: int, size: int) -> DataFrame:
        whole, rest, edges = counts(size)
        n = len(known)
        base = spark.range(first * n, end * n).select(
            F.floor(F.col("id") / n).alias("shard"), F.pmod("id", F.lit(n)).alias("k")).withColumn(
            "taken", F.element_at(F.array(*[F.lit(w).cast("long") for w in whole]), (F.col("k") + 1).cast("int")))
        u = _unit(mix.seed, F.col("id"), F.lit(size))
        place = F.size(F.filter(F.array(*[F.lit(e) for e in edges[:-1]]), lambda e: e <= F.col("u")))
        drawn = spark.range(first * rest, end * rest).withColumn("u", u).select(
            F.floor(F.col("id") / max(rest, 1)).alias("shard"), place.cast("long").alias("k"), F.lit(1).cast("long").alias("taken"))
        return base.unionByName(drawn)

    per_shard = of_shards(0, shards - 1, mix.shard_slots).unionByName(of_shards(shards - 1, shards, last))
    per_shard = per_shard.groupBy("shard", "k").agg(F.sum("taken").alias("taken")).where("taken > 0")
    before = Window.partitionBy("k").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    per_shard = per_shard.withColumn("first", F.coalesce(F.sum("taken").over(before), F.lit(0)))
    pick = (F.col("k") + 1).cast("int")
    slot_rows = expanding(per_shard, ["shard", "k"]).select(
        "shard", F.element_at(F.array(*[F.lit(r.number) for r in known]), pick).alias("number"),
        F.element_at(F.array(*[F.lit(r.blocks) for r in known]), pick).alias("blocks"),
        F.explode(F.sequence(F.col("first"), F.col("first") + F.col("taken") - 1)).alias("slot"))
    slot_rows = slot_rows.withColumn("pass", F.floor(F.col("slot") / F.col("blocks"))).where(F.col("pass") < mix.max_passes)
    block = permuted(F.pmod("slot", "blocks"), F.col("blocks"), F.lit(mix.seed), F.col("number"), F.col("pass"))
    return slot_rows.select("shard", "number", "pass", block.alias("block")).hint("merge")


def _pieces(placed: DataFrame, mix: Mix, key: str) -> DataFrame:
    """Documents cut at block borders: their ``key`` and ``number, block, from_word, words`` (1-based first word)."""
    b, begin, end = mix.block_words, F.col("begin"), F.col("begin") + F.col("size")
    cut = placed.where("size > 0").withColumn("block", F.explode(F.sequence(F.floor(begin / b), F.floor((end - 1) / b))))
    lo, hi = F.greatest(begin, F.col("block") * b), F.least(end, (F.col("block") + 1) * b)
    return cut.select(key, "number", "block", (lo - begin + 1).alias("from_word"), (hi - lo).alias("words"))


def plan_mix(docs: DataFrame, mix: Mix = Mix(), key: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Lay out a mix: all documents with their source's numbers, and the pieces that the mix takes.

    The first table has ``doc_id, size, source, number, source_size, target``;
    the second ``shard, pass, number, block, doc_id, from_word, words``, one row
    per drawn block and document in it.  Documents without words have no piece.
    Another column may be the ``key`` of both tables; the first then has it beside ``doc_id``.
    """
    spark = docs.sparkSession
    placed = materialize(_laid_out(docs, mix, key))
    sources = source_targets(spark, placed, mix)
    placed = placed.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))).select(
        key, *(["doc_id"] if key != "doc_id" else []), "size", "begin", "d.source", "number", "source_size", "target")
    taken = _pieces(placed, mix, key).join(drawn_blocks(spark, sources, mix), ["number", "block"])
    return placed.drop("begin"), taken


def mix_shares(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """How many words of every document the mix takes.

    Returns ``doc_id, size, source_size, target, taken``.  A source's taken
    words come within a few blocks a shard of its target, and no document is
    taken more than ``max_passes`` times.  Null texts have size 0; null is a
    source like any other.  Rows are told apart by a number of their own, so
    ids may repeat or be null.
    """
    sized, taken = plan_mix(docs.withColumn(ROW, F.monotonically_increasing_id()), mix, ROW)
    per_row = taken.groupBy(ROW).agg(F.sum("words").alias("taken"))
    return sized.join(per_row, ROW, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"))


def mixed_texts(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The mixed corpus: rows of ``docs`` whose ``text`` is one document's part of one drawn block.

    White space between the words of a part is kept as it was, that before a
    later part's first word goes.  A block's parts carry the ``doc_id`` and
    other columns of their documents.  Documents without words have no
    part in the mix; ids may repeat or be null.
    """
    numbered = materialize(docs.withColumn(ROW, F.monotonically_increasing_id()))
    _, taken = plan_mix(numbered, mix, ROW)
    parts = taken.groupBy(ROW).agg(F.collect_list(F.struct("from_word", "words")).alias("parts"))
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    rows = numbered.select(ROW, "doc_id", "text", F.struct(F.lit(0), *[F.col(f"`{c}`") for c in others]).alias("others"))
    # Cut after the join: arrays of words take twice the room of their text in a shuffle.
    words = F.split("text", f"(?<![{SPACES}])(?=[{SPACES}]+[^{SPACES}])")
    cut = rows.join(parts, ROW).select("doc_id", "others", words.alias("cut"), F.explode("parts").alias("part"))
    text = F.array_join(F.slice("cut", F.col("part.from_word").cast("int"), F.col("part.words").cast("int")), "")
    text = F.when(F.col("part.from_word") > 1, F.regexp_replace(text, f"^[{SPACES}]+", "")).otherwise(text)
    own = {"doc_id": F.col("doc_id"), "text": text.alias("text")}
    return cut.select(*[own.get(c, F.col("others").getField(c).alias(c)) for c in docs.columns])
