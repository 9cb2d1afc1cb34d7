"""Nearest neighbours by inner product over learned binary codes.

Vectors are rotated and cut to signs.  A code is split into bytes, each with
posting lists by value.  Two codes within a Hamming radius must agree closely
in at least one byte, so probing the lists of near byte values finds every code
within the radius; those are reranked by their original vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

BYTE_VALUES = np.arange(256, dtype=np.uint8)


@dataclass
class Codebook:
    """Rotation from vectors to code bits, and the Hamming radius that holds near neighbours."""

    center: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.center) @ self.rotation > 0, axis=1)


def _learned_rotation(x: np.ndarray, rng: np.random.Generator, rounds: int = 25) -> np.ndarray:
    """A rotation that brings centred vectors close to their own signs (iterative quantisation)."""
    rotation, _ = np.linalg.qr(rng.normal(size=(x.shape[1], x.shape[1])))
    for _ in range(rounds):
        u, _, vt = np.linalg.svd(x.T @ np.sign(x @ rotation))
        rotation = u @ vt
    return rotation


def fit_codebook(sample: np.ndarray, neighbours: int, bits: int = 256, queries: int = 512,
                 recall: float = 0.98, seed: int = 3) -> Codebook:
    """Learn rotations and the radius from sample vectors.

    The radius holds the share ``recall`` of the true neighbours of ``queries``
    sample vectors within the sample.  Neighbours in a larger set are closer,
    so the radius errs on the wide side.
    """
    rng = np.random.default_rng(seed)
    center = sample.mean(axis=0)
    dims = sample.shape[1]
    count = -(-bits // dims)
    rotation = np.hstack([_learned_rotation(sample - center, rng) for _ in range(count)])[:, :max(8, bits // 8 * 8)]
    book = Codebook(center, rotation, rotation.shape[1])
    codes = book.encode(sample)
    distances = []
    for q in range(min(queries, len(sample))):
        nearness = sample @ sample[q]
        nearness[q] = -np.inf
        near = np.argsort(-nearness)[:min(neighbours, len(sample) - 1)]
        distances.append(np.bitwise_count(codes[near] ^ codes[q]).sum(axis=1))
    if distances and len(distances[0]):
        book.radius = int(np.ceil(np.quantile(np.concatenate(distances), recall)))
    return book


class CodeIndex:
    """Posting lists of one block of codes, by byte position and value."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.sizes = [np.bincount(codes[:, j], minlength=256) for j in range(codes.shape[1])]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows of all codes that differ from ``code`` in at most ``radius`` bits."""
        parts = self.codes.shape[1]
        share, rest = divmod(radius, parts)
        met = np.zeros(len(self.codes), bool)
        for j in range(parts):
            near = np.bitwise_count(BYTE_VALUES ^ code[j]) <= share - (j > rest)
            met[self.order[np.repeat(near, self.sizes[j]), j]] = True
        rows = np.flatnonzero(met)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= radius]


def usable(vector: Column) -> Column:
    """Vectors that have a direction: not null, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    values = table[column].combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


class _Block:
    """One block of vectors: candidates are added, then queries stream past their index."""

    def __init__(self, book: Codebook, k: int):
        self.book, self.k, self.parts, self.index = book, k, [], None

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.parts.append((ids, vectors))

    def search(self, ids: np.ndarray, vectors: np.ndarray):
        """``query_id, vec_id, score`` of the nearest ``k`` of the block for each query."""
        if self.index is None:
            self.ids, self.x = (np.concatenate(c) for c in zip(*self.parts))
            self.parts, self.index = [], CodeIndex(self.book.encode(self.x))
        for query_id, q, code in zip(ids, vectors, self.book.encode(vectors)):
            near = self.index.within(code, self.book.radius)
            near = near[self.ids[near] != query_id]
            if len(near) < self.k:
                near = np.flatnonzero(self.ids != query_id)
            scores = (self.x[near] * q).sum(axis=1)
            best = np.lexsort((self.ids[near], -scores))[:self.k]
            yield np.full(len(best), query_id), self.ids[near[best]], scores[best]


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, sample_rows: int = 8192, block_rows: int = 16384) -> DataFrame:
    """The ``k`` nearest other vectors of every query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks queries
    among them.  ``score`` is the inner product in double precision; ties go to
    the smaller ``vec_id``.  The codebook is learned from ``sample_rows``
    vectors and every vector is indexed.  Candidates move once, into blocks of
    about ``block_rows``; queries visit every block and stream past its index,
    so a task holds one block however many queries there are.  A block with
    fewer than ``k`` codes in the radius is compared whole, so a query far from
    everything still gets its neighbours.  Vectors that are null, zero or hold
    null or non-finite components take no part, nor do those of another length
    than most.  A repeated row is a neighbour of its own but never of rows with
    its ``vec_id``.
    """
    spark = vectors.sparkSession
    clean = vectors.select("vec_id", "embedding", is_query.alias("is_query")).where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    lengths = clean.groupBy(F.size("embedding").alias("dims")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("dims")).first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    clean = clean.where(F.size("embedding") == lengths.dims)
    sample = clean.orderBy(F.xxhash64("vec_id"), "vec_id").select("embedding").limit(sample_rows).collect()
    book = spark.sparkContext.broadcast(fit_codebook(np.array([r.embedding for r in sample]), k))
    blocks = -(-lengths.n // block_rows)
    own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")
    rows = clean.select(own, F.lit(False).alias("asks"), "vec_id", "embedding").unionByName(
        clean.where("is_query").select(every, F.lit(True).alias("asks"), "vec_id", "embedding"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def search(batches):
        number, block = None, None
        for batch in batches:
            places, asks, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            x, found = _matrix(pa.table({"x": batch.column(3)}), "x"), []
            cuts = np.flatnonzero((np.diff(places) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for a, b in zip(np.r_[0, cuts], np.r_[cuts, len(ids)]):
                if a == b:
                    continue
                if places[a] != number:
                    number, block = places[a], _Block(book.value, k)
                if not asks[a]:
                    block.add(ids[a:b], x[a:b])
                elif block.parts or block.index:
                    found += block.search(ids[a:b], x[a:b])
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])

    found = rows.repartition(tasks, "block").sortWithinPartitions("block", "asks").mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
