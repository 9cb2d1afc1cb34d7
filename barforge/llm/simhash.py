"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is eight positional bytes.  Two fingerprints that differ in at
most ``d`` bits share at least ``8 - d`` of them, so the inverted index lists
documents under every choice of ``8 - d`` byte positions with their values: a
pair that meets in a list has the guaranteed count of shared bytes.  The shared
bytes of each such pair are tallied, then the bits are compared.  Equal
fingerprints enter the index once, and one list holds at most ``256 ** d``
fingerprints whatever the size of the corpus.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from barforge.llm.components import connected_components
from barforge.session import materialize

HASH_SEED = 42
NO_ID = (1 << 63) - 1
ROW = "_row_number"


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles (repeats count); 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs], ">u8")
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, *keys: str) -> DataFrame:
    """``doc_id``, further ``keys`` (longs) and ``bits`` (the fingerprint as a signed long) for every document."""
    names = ["doc_id", *keys]

    def batches(rows):
        for batch in rows:
            bits = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(np.array(bits, np.uint64).view(np.int64))], [*names, "bits"])

    return docs.select(*names, "text").mapInArrow(batches, ", ".join(f"{n} long" for n in [*names, "bits"]))


def _shared_bytes(a: Column, b: Column) -> Column:
    """How many of the eight positional bytes of two fingerprints are equal."""
    return sum(F.when(a.bitwiseXOR(b).bitwiseAND(F.lit(_byte_mask([i]))) == 0, 1).otherwise(0) for i in range(8))


def _byte_mask(positions) -> int:
    mask = sum(0xFF << (8 * i) for i in positions)
    return mask - (1 << 64) if mask >> 63 else mask


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a, b`` of ``node`` whose ``bits`` differ in 1 to ``max_bits`` places (``max_bits`` below 8).

    ``prints`` has one row per different fingerprint.  The lists are dozens of times larger than ``prints``, from which
    Spark estimates their size, so the join asks for a merge: neither side may be broadcast through the driver.
    """
    needed = 8 - max_bits
    masks = [_byte_mask(kept) for kept in combinations(range(8), needed)]
    postings = prints.select("node", "bits", F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(m)) for m in masks])).alias("positions", "key"))
    left = postings.select("positions", "key", F.col("node").alias("a"), F.col("bits").alias("a_bits"))
    right = postings.select("positions", "key", F.col("node").alias("b"), F.col("bits").alias("b_bits"))
    a, b = F.col("a_bits"), F.col("b_bits")
    near = (F.col("a") < F.col("b")) & (_shared_bytes(a, b) >= needed) & (F.bit_count(a.bitwiseXOR(b)) <= max_bits)
    return left.join(right.hint("merge"), ["positions", "key"]).where(near).select("a", "b").distinct()


def _components(prints: DataFrame, max_bits: int) -> DataFrame:
    """``bits`` of every fingerprint and its ``component``: the smallest ``(id, bits)`` that links lead to.

    The ``id`` is a fingerprint's smallest ``doc_id``, or ``NO_ID``.
    """
    nodes = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("id")).select(
        "bits", F.struct(F.coalesce("id", F.lit(NO_ID)).alias("id"), "bits").alias("node")))
    components = connected_components(near_links(nodes, max_bits))
    return nodes.join(components, "node", "left").select("bits", F.coalesce("component", "node").alias("component"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Every document with its ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links.
    Texts that are null, empty or without words have fingerprint zero and are
    linked like any other, as are rows with a null ``doc_id``; the component is
    null if it has null ids only.  Different texts under one ``doc_id`` are not
    linked by it.  Repeated rows are returned as often as they came.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    named = _components(prints, max_bits).select("bits", F.nullif("component.id", F.lit(NO_ID)).alias("component_id"))
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of every group of near duplicates: the one of smallest ``doc_id``, null ids last.

    Rows are told apart by a number of their own, so ids may repeat or be null.
    """
    rows = materialize(docs.withColumn(ROW, F.monotonically_increasing_id()))
    prints = materialize(fingerprints(rows, shingle_words, ROW))
    firsts = prints.groupBy("bits").agg(F.min(F.struct(F.coalesce("doc_id", F.lit(NO_ID)), ROW)).alias("first"))
    heads = _components(prints, max_bits).where(F.col("component.bits") == F.col("bits"))
    return rows.join(firsts.join(heads, "bits").select(f"first.{ROW}"), ROW, "left_semi").select(*[f"`{c}`" for c in docs.columns])
