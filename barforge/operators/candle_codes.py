"""A tokenizer for scaled candles: two tokens a bar, the first coarse, the second refining it.

A bar of six scaled channels is projected on the six axes along which training bars spread most.  Every axis is cut
in halves at the mean of its values, every half again, and so on; which half a bar falls into is one bit.  Each
next bit goes to the axis where it removes most squared error.  The first bits make the coarse token, the rest the
fine one, and a token pair decodes to the mean of its cell on every axis.

Training brings 6 x 6 moments and a histogram of bounded size to the driver, whatever the number of bars.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.session import write_table

TOKEN_BITS = 10
BINS_PER_UNIT = 128


@dataclass
class Axis:
    """Direction, cell borders in order, bits in either token, and cell means at coarse and at full depth."""

    direction: list[float]
    borders: list[float]
    coarse_bits: int
    fine_bits: int
    coarse_means: list[float]
    full_means: list[float]


ENCODER = "axis int, direction array<double>, borders array<double>, coarse_bits int, fine_bits int"
DECODER = "axis int, coarse_means array<double>, full_means array<double>"


class _Cells:
    """Cells of one axis while they are being halved, over histogram values (ascending) and their counts."""

    def __init__(self, values: np.ndarray, counts: np.ndarray):
        self.values, self.counts, self.depth = values, counts, 0
        self.edges, self.borders, self.means = [0, len(values)], [], [self._mean(0, len(values), 0.0)]

    def _mean(self, a: int, b: int, empty: float) -> float:
        n = self.counts[a:b].sum()
        return float((self.values[a:b] * self.counts[a:b]).sum() / n) if n else empty

    def error(self) -> float:
        near = np.repeat(self.means, np.diff(self.edges))
        return float((self.counts * (self.values - near) ** 2).sum())

    def halved(self) -> _Cells:
        new = _Cells(self.values, self.counts)
        new.depth, new.edges, new.means = self.depth + 1, [0], []
        for i, (a, b, mean) in enumerate(zip(self.edges, self.edges[1:], self.means)):
            k = a + int(np.searchsorted(self.values[a:b], mean))
            new.edges += [k, b]
            new.means += [self._mean(a, k, mean), self._mean(k, b, mean)]
            new.borders += [mean, *self.borders[i:i + 1]]
        return new


def _spend_bits(cells: list[_Cells], bits: int) -> list[_Cells]:
    """Halve the cells of one axis per bit, the axis with the largest gain each time."""
    cells = list(cells)
    finer = [c.halved() for c in cells]
    for _ in range(bits):
        best = int(np.argmax([c.error() - f.error() for c, f in zip(cells, finer)]))
        cells[best], finer[best] = finer[best], finer[best].halved()
    return cells


def fit_codes(scaled: DataFrame, bits: int = TOKEN_BITS) -> list[Axis]:
    """Learn the axes and cells from bars with an array ``z`` of scaled channels."""
    z = scaled.select("z")
    size = F.size("z")
    pairs = z.select(F.posexplode("z").alias("i", "a"), "z").select("i", "a", F.posexplode("z").alias("j", "b"))
    moments = {(r.i, r.j): r.m for r in pairs.groupBy("i", "j").agg(F.avg(F.col("a") * F.col("b")).alias("m")).collect()}
    dims = 1 + max((i for i, _ in moments), default=5)
    matrix = np.array([[moments.get((i, j), 0.0) for j in range(dims)] for i in range(dims)])
    directions = np.linalg.eigh((matrix + matrix.T) / 2)[1].T[::-1]
    projected = F.array(*[sum((F.get("z", F.lit(k)) * float(w) for k, w in enumerate(d)), F.lit(0.0))
                          for d in directions])
    values = z.where(size == dims).select(F.posexplode(projected).alias("axis", "p"))
    bins = values.groupBy("axis", F.floor(F.col("p") * BINS_PER_UNIT).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("p").alias("v")).collect()
    start = []
    for axis in range(dims):
        own = sorted((r.v, r.n) for r in bins if r.axis == axis)
        start.append(_Cells(np.array([v for v, _ in own], float), np.array([n for _, n in own], float)))
    coarse = _spend_bits(start, bits)
    full = _spend_bits(coarse, bits)
    return [Axis([float(w) for w in d], f.borders, c.depth, f.depth - c.depth, c.means, f.means)
            for d, c, f in zip(directions, coarse, full)]


def save_codes(spark: SparkSession, codes: list[Axis], folder: str) -> None:
    """Write the ``encoder`` and the ``decoder`` as tables below ``folder``."""
    write_table(spark.createDataFrame(
        [(i, a.direction, a.borders, a.coarse_bits, a.fine_bits) for i, a in enumerate(codes)], ENCODER), f"{folder}/encoder")
    write_table(spark.createDataFrame(
        [(i, a.coarse_means, a.full_means) for i, a in enumerate(codes)], DECODER), f"{folder}/decoder")


def load_codes(spark: SparkSession, folder: str) -> list[Axis]:
    """Read a saved tokenizer (one row per axis)."""
    rows = spark.read.parquet(f"{folder}/encoder").join(spark.read.parquet(f"{folder}/decoder"), "axis")
    return [Axis(r.direction, r.borders, r.coarse_bits, r.fine_bits, r.coarse_means, r.full_means)
            for r in sorted(rows.collect(), key=lambda r: r.axis)]


def encode(codes: list[Axis], z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coarse and fine tokens of scaled bars ``[n, channels]``."""
    s1, s2 = np.zeros(len(z), np.int32), np.zeros(len(z), np.int32)
    for axis in codes:
        cell = np.searchsorted(axis.borders, z @ np.array(axis.direction), side="right")
        s1 = (s1 << axis.coarse_bits) | (cell >> axis.fine_bits)
        s2 = (s2 << axis.fine_bits) | (cell & ((1 << axis.fine_bits) - 1))
    return s1.astype(np.int32), s2.astype(np.int32)


def decode(codes: list[Axis], s1: np.ndarray, s2: np.ndarray | None = None) -> np.ndarray:
    """Scaled bars of tokens, from the coarse token alone or from both; equal tokens give equal bars."""
    out = np.zeros((len(s1), len(codes)))
    for axis in reversed(codes):
        cell, means = s1 & ((1 << axis.coarse_bits) - 1), axis.coarse_means
        s1 = s1 >> axis.coarse_bits
        if s2 is not None:
            cell, means = (cell << axis.fine_bits) | (s2 & ((1 << axis.fine_bits) - 1)), axis.full_means
            s2 = s2 >> axis.fine_bits
        out += np.array(means)[cell][:, None] * np.array(axis.direction)
    return out


def tokenize(scaled: DataFrame, codes: list[Axis]) -> DataFrame:
    """Replace ``z`` by its tokens ``s1`` and ``s2`` and the bars ``coarse`` and ``full`` decoded from them."""
    kept = [f for f in scaled.schema if f.name != "z"]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
                       + ["s1 int, s2 int, coarse array<double>, full array<double>"])

    def run(batches):
        for rows in batches:
            out = rows[[f.name for f in kept]].copy()
            z = np.stack(rows["z"].to_numpy()) if len(rows) else np.zeros((0, len(codes)))
            out["s1"], out["s2"] = encode(codes, z)
            out["coarse"] = list(decode(codes, out["s1"].to_numpy()))
            out["full"] = list(decode(codes, out["s1"].to_numpy(), out["s2"].to_numpy()))
            yield out

    return scaled.mapInPandas(run, schema)
