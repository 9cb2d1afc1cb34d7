"""Exact recursive exponential moving averages as a blocked scan.

The average ``y_0 = x_0``, ``y_j = a*x_j + (1-a)*y_{j-1}`` with ``a = 2/(span+1)``
has no built-in Spark function and is recursive, so a series cannot be split
naively.  With ``r = 1 - a`` the recursion is linear, which allows three
distributed steps:

1. Cut each numbered series into blocks of ``B`` rows.  Inside a block the
   average started from zero is ``local_j = r^p * sum_{i<=p} a*x_i*r^(-i)``
   (``p`` the position in the block), a plain running-sum window.  ``B`` is
   small enough that ``r^(-B)`` stays far from overflow.
2. The true value at the end of every earlier block enters block ``t`` as a
   carry ``C = sum_j L_j * r^(B*(t-1-j))`` over earlier block ends ``L_j``
   (the series' first value acts as block ``-1``).  Each block end is copied to
   the following blocks until its weight underflows to exactly zero in double
   precision, then summed per target block: a bounded groupBy, not a scan.
3. ``y_j = local_j + r^(p+1) * C``.

The result equals the sequential recursion up to floating rounding at any
block size, and no task ever holds more than one block of a series.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.operators.series import BLOCK, DEFAULT_BLOCK_ROWS

# Largest exponent used for r^(-p) inside a block (e^400 ~ 5e173 leaves room
# for values up to ~1e130 before overflow).
_MAX_EXPONENT = 400.0
# Below e^-745 a double underflows to zero.
_UNDERFLOW = 745.0


def ema_alpha(span: float) -> float:
    return 2.0 / (span + 1.0)


def ema(df: DataFrame, keys: Sequence[str], specs: Sequence[tuple[str, Column, float]],
        block_rows: int = DEFAULT_BLOCK_ROWS, rn: str = "rn") -> DataFrame:
    """Add one exponential average column per ``(output, value, span)``.

    ``df`` must carry ``rn``, the 0-based position in the series (see
    :func:`barforge.operators.series.number_rows`), and no NULL values in the
    averaged columns.  If it already carries a ``_block`` column it must be
    ``rn // block_rows``; the scan then reuses that partitioning.
    """
    keys = list(keys)
    specs = list(specs)
    log_r = {out: (math.log(1.0 - ema_alpha(span)) if span > 1 else None) for out, _, span in specs}
    steep = max((-v for v in log_r.values() if v is not None), default=0.0)
    b = block_rows
    while b > 1 and steep * b > _MAX_EXPONENT:
        b //= 2
    if b == block_rows and BLOCK in df.columns:
        block_col = BLOCK
        staged = df
    else:
        block_col = "_eblock"
        staged = df.withColumn(block_col, F.floor(F.col(rn) / F.lit(b)).cast("long"))
    staged = staged.withColumn("_epos", (F.col(rn) - F.col(block_col) * F.lit(b)).cast("double"))

    running = Window.partitionBy(*keys, block_col).orderBy(rn).rowsBetween(Window.unboundedPreceding, 0)
    local = {}
    for out, value, span in specs:
        lr = log_r[out]
        if lr is None:
            local[f"_loc_{out}"] = value.cast("double")
            continue
        a = ema_alpha(span)
        local[f"_loc_{out}"] = (F.exp(F.col("_epos") * F.lit(lr))
                                * F.sum(F.lit(a) * value.cast("double") * F.exp(F.col("_epos") * F.lit(-lr))).over(running))
    staged = staged.withColumns(local)

    smooth = [(out, log_r[out]) for out, _, _ in specs if log_r[out] is not None]
    if not smooth:
        return staged.drop("_epos").withColumnsRenamed({f"_loc_{o}": o for o, _, _ in specs}).drop(
            *([block_col] if block_col == "_eblock" else []))

    reach = max(int(math.ceil(_UNDERFLOW / (-lr * b))) + 1 for _, lr in smooth)
    ends = staged.groupBy(*keys, block_col).agg(
        *[F.max_by(F.col(f"_loc_{out}"), F.col(rn)).alias(f"_end_{out}") for out, _ in smooth])
    seeds = staged.where(F.col(rn) == 0).select(
        *keys, F.lit(-1).cast("long").alias(block_col),
        *[value.cast("double").alias(f"_end_{out}") for out, value, span in specs if log_r[out] is not None])
    fanned = ends.unionByName(seeds).withColumn("_d", F.explode(F.sequence(F.lit(0), F.lit(reach - 1))))
    carries = fanned.groupBy(*keys, (F.col(block_col) + 1 + F.col("_d")).alias(block_col)).agg(
        *[F.sum(F.col(f"_end_{out}") * F.exp(F.col("_d") * F.lit(lr * b))).alias(f"_car_{out}")
          for out, lr in smooth])
    result = staged.join(carries, on=keys + [block_col], how="left")
    result = result.withColumns({
        f"_loc_{out}": F.col(f"_loc_{out}") + F.exp((F.col("_epos") + 1) * F.lit(lr))
        * F.coalesce(F.col(f"_car_{out}"), F.lit(0.0)) for out, lr in smooth})
    result = result.drop("_epos", *[f"_car_{out}" for out, _ in smooth])
    if block_col == "_eblock":
        result = result.drop("_eblock")
    return result.withColumnsRenamed({f"_loc_{o}": o for o, _, _ in specs})
