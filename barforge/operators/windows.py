"""Splits, fixed windows and window-start sampling over numbered series.

Windows are described by their start row first (anchors) and only then
expanded to bars, either by a row-local ``explode`` or by :func:`bars_in_windows`,
a range join expressed as an equi-join on blocks of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.session import expanding

JOIN_BLOCK_ROWS = 64


def split_by_fractions(numbered: DataFrame, cuts: Sequence[tuple[str, float]], last_label: str,
                       rn: str = "rn", n: str = "n") -> DataFrame:
    """Label rows by cut points ``floor(n * fraction)`` computed in double arithmetic.

    ``cuts`` lists ``(label, cumulative fraction)`` in order; rows at or past
    the last cut get ``last_label``.
    """
    expr = None
    for label, fraction in cuts:
        cut = F.floor(F.col(n).cast("double") * F.lit(float(fraction)))
        expr = (F.when(F.col(rn) < cut, F.lit(label)) if expr is None
                else expr.when(F.col(rn) < cut, F.lit(label)))
    return numbered.withColumn("split", expr.otherwise(F.lit(last_label)))


def chunk_rows(numbered: DataFrame, length: int, step: int | None = None, rn: str = "rn", n: str = "n") -> DataFrame:
    """Copy each row into every full window holding it.

    Windows start at rows ``0, step, 2*step, ...`` while ``start + length <= n``.
    Adds ``window_start`` and ``pos`` (row - start).  Row-local: no shuffle.
    """
    step = step or length
    r = F.col(rn)
    lo = F.ceil(F.greatest(r - (length - 1), F.lit(0)) / F.lit(step)).cast("long") * step
    last_start = F.floor((F.col(n) - length) / F.lit(step)).cast("long") * step
    hi = F.least(F.floor(r / F.lit(step)).cast("long") * step, last_start)
    starts = F.when((lo <= hi) & (F.col(n) >= length), F.sequence(lo, hi, F.lit(step).cast("long"))).otherwise(
        F.array().cast("array<bigint>"))
    return numbered.withColumn("window_start", F.explode(starts)).withColumn(
        "pos", (r - F.col("window_start")).cast("int"))


def bars_in_windows(windows: DataFrame, bars: DataFrame, start: Column, length: Column,
                    keys: Sequence[str] = ("symbol",), pos: str = "pos", block_rows: int = JOIN_BLOCK_ROWS) -> DataFrame:
    """Attach to every window the bars of rows ``start .. start + length - 1``; ``pos`` is 0 at the start.

    A window is copied once per block of rows that it touches and meets the
    bars of those blocks, so the shuffle carries windows and bars, never one
    row per window and position.  ``bars`` holds ``keys``, ``rn`` and the wanted
    columns.  Windows without rows, or past the end of their series, give none.
    """
    touched = F.sequence(F.floor(start / block_rows), F.floor((start + length - 1) / block_rows))
    staged = (windows.withColumns({"_start": start.cast("long"), "_length": length}).where(F.col("_length") > 0)
              .withColumn("_join_block", F.explode(touched)))
    blocks = bars.withColumn("_join_block", F.floor(F.col("rn") / block_rows))
    joined = expanding(staged, [*keys, "_join_block"]).join(blocks, on=[*keys, "_join_block"], how="inner")
    offset = F.col("rn") - F.col("_start")
    return (joined.where((offset >= 0) & (offset < F.col("_length"))).withColumn(pos, offset.cast("int"))
            .drop("_start", "_length", "_join_block"))


def md5_u64(*parts: Column) -> Column:
    """The first 16 hex digits of the MD5 of ``'|'``-joined text, as an unsigned 64-bit value.

    Returned as a DECIMAL(20, 0) so the full unsigned range stays exact.
    """
    text = F.concat_ws("|", *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 16), 16, 10).cast("decimal(20,0)")
