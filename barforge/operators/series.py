"""Series primitives that never put a whole series into one task.

A *series* is the rows of one key (usually a symbol, sometimes a file) in time
order.  One symbol may hold a large share of all rows, so a plain
``Window.partitionBy(symbol)`` would sort that symbol in a single task.  The
helpers here split the work instead:

* :func:`number_rows` counts rows per (series, time bucket), takes a running
  total over that small bucket table and numbers rows inside each bucket.
  The result is ``rn``, the 0-based position in the series, and ``n``, the
  series length.
* :func:`with_halo` cuts a numbered series into blocks of ``block_rows`` rows
  and copies the few rows a bounded frame needs from the neighbouring blocks,
  so ``lag``/``lead`` and ``rowsBetween(-k, k)`` frames run per block.
* :func:`running_totals` computes prefix sums / maxima along a series with a
  two-level carry over block and super-block tables.

Every step is a groupBy, join or window over bounded partitions; the only
per-series windows run over the small bucket and super-block tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 86_400_000
DEFAULT_BLOCK_ROWS = 2048
SUPER_BLOCKS = 4096
ID_BITS = 16

BLOCK = "_block"
CORE = "_core"


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in names]


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                time_col: str = "ts", bucket_ms: int = DAY_MS,
                rn: str = "rn", n: str | None = "n", bucket: Column | None = None) -> DataFrame:
    """Add ``rn`` (0-based position within the series) and optionally ``n``.

    Rows are counted per (series, bucket); by default the bucket is the day of
    ``time_col``, and ``order`` must begin with ``time_col`` (ties broken by the
    later columns).  Rows with a NULL ``time_col`` are dropped.  A custom
    ``bucket`` must be non-decreasing along ``order``.
    """
    keys = list(keys)
    if bucket is None:
        bucket = F.floor(F.unix_millis(F.col(time_col)) / F.lit(bucket_ms)).cast("long")
        staged = df.where(F.col(time_col).isNotNull()).withColumn("_bucket", bucket)
    else:
        staged = df.withColumn("_bucket", bucket)
    counts = staged.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    by_series = Window.partitionBy(*keys)
    before = by_series.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys, "_bucket",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
        *([F.sum("_cnt").over(by_series).alias(n)] if n else []),
    )
    joined = staged.join(offsets, on=keys + ["_bucket"], how="inner")
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    return (joined.withColumn(rn, (F.col("_offset") + F.row_number().over(in_bucket) - 1).cast("long"))
            .drop("_bucket", "_offset"))


def number_by_id(df: DataFrame, id_col: str, rn: str = "rn") -> DataFrame:
    """Add ``rn``, the 0-based position of each row in the whole table by its whole-number id.

    Ids sharing all but their last 16 bits form a bucket.  Buckets are counted,
    their counts summed up by the next 16 bits, and so on; each level adds the
    rows before a bucket inside its parent.  No window holds more than 65,536
    buckets, whatever the size of the table.  Rows without an id are dropped.
    """
    def parent(c: str) -> Column:
        return F.shiftright(F.col(c), ID_BITS)

    staged = df.where(F.col(id_col).isNotNull()).withColumn("_l1", parent(id_col).cast("long"))
    levels = [staged.groupBy("_l1").agg(F.count(F.lit(1)).alias("_cnt"))]
    for k in (2, 3):
        levels.append(levels[-1].groupBy(parent(f"_l{k - 1}").alias(f"_l{k}")).agg(F.sum("_cnt").alias("_cnt")))
    before = None
    for k in (3, 2, 1):
        level = levels[k - 1].withColumn(f"_l{k + 1}", parent(f"_l{k}") if k < 3 else F.lit(0).cast("long"))
        earlier = Window.partitionBy(f"_l{k + 1}").orderBy(f"_l{k}").rowsBetween(Window.unboundedPreceding, -1)
        inside = level.withColumn("_inside", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)))
        if before is not None:
            inside = inside.join(before, on=f"_l{k + 1}", how="inner").withColumn(
                "_inside", F.col("_inside") + F.col("_before"))
        before = inside.select(f"_l{k}", F.col("_inside").alias("_before"))
    in_bucket = Window.partitionBy("_l1").orderBy(id_col)
    return (staged.join(before, on="_l1", how="inner")
            .withColumn(rn, (F.col("_before") + F.row_number().over(in_bucket) - 1).cast("long"))
            .drop("_l1", "_before"))


def with_halo(df: DataFrame, before: int, after: int, block_rows: int = DEFAULT_BLOCK_ROWS,
              rn: str = "rn") -> DataFrame:
    """Assign rows to blocks of ``block_rows`` and copy neighbours as halo rows.

    Each row keeps one *core* copy in its own block; the last ``before`` rows of
    a block are also copied into the next block and the first ``after`` rows
    into the previous one (``_core`` false).  A window partitioned by
    ``(keys, _block)`` and ordered by ``rn`` then sees every row it needs for
    frames reaching ``before`` rows back and ``after`` rows ahead.  Filter on
    ``_core`` (see :func:`core_rows`) after computing the window columns.
    """
    if before > block_rows or after > block_rows:
        raise ValueError("halo larger than a block")
    block = F.floor(F.col(rn) / F.lit(block_rows)).cast("long")
    pos = F.col(rn) % F.lit(block_rows)
    copies = F.array(
        F.struct(block.alias("b"), F.lit(True).alias("c")),
        F.when(pos >= F.lit(block_rows - before), F.struct((block + 1).alias("b"), F.lit(False).alias("c"))),
        F.when(pos < F.lit(after), F.struct((block - 1).alias("b"), F.lit(False).alias("c"))),
    )
    exploded = df.withColumn("_copy", F.explode(F.filter(copies, lambda x: x.isNotNull())))
    return exploded.withColumns({BLOCK: F.col("_copy.b"), CORE: F.col("_copy.c")}).drop("_copy")


def block_window(keys: Sequence[str], rn: str = "rn") -> Window:
    """Window over one block (with its halo) of each series, in series order."""
    return Window.partitionBy(*keys, BLOCK).orderBy(rn)


def core_rows(df: DataFrame) -> DataFrame:
    """Keep the core copy of each row; the ``_block`` column stays for reuse."""
    return df.where(F.col(CORE)).drop(CORE)


def running_totals(df: DataFrame, keys: Sequence[str], specs: Sequence[tuple[str, Column, str]],
                   block_rows: int = DEFAULT_BLOCK_ROWS, rn: str = "rn") -> DataFrame:
    """Prefix aggregates along each series, inclusive of the current row.

    ``specs`` holds ``(output, value, kind)`` with kind ``"sum"`` or ``"max"``.
    Within a block the prefix is a window; the carry from earlier blocks comes
    from the block table, summarised per super-block so that the only
    whole-series window runs over ``n / block_rows / SUPER_BLOCKS`` rows.
    """
    keys = list(keys)
    staged = df if BLOCK in df.columns else df.withColumn(
        BLOCK, F.floor(F.col(rn) / F.lit(block_rows)).cast("long"))
    staged = staged.withColumns({f"_v_{out}": value for out, value, _ in specs})

    def agg(kind: str, c: str) -> Column:
        return F.sum(c) if kind == "sum" else F.max(c)

    def combine(kind: str, a: Column, b: Column) -> Column:
        if kind == "sum":
            return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
        return F.greatest(a, b)

    inside = Window.partitionBy(*keys, BLOCK).orderBy(rn).rowsBetween(Window.unboundedPreceding, 0)
    blocks = staged.groupBy(*keys, BLOCK).agg(
        *[agg(kind, f"_v_{out}").alias(f"_b_{out}") for out, _, kind in specs])
    blocks = blocks.withColumn("_super", F.floor(F.col(BLOCK) / F.lit(SUPER_BLOCKS)).cast("long"))
    in_super = Window.partitionBy(*keys, "_super").orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*keys, BLOCK, "_super", *[
        agg(kind, f"_b_{out}").over(in_super).alias(f"_bp_{out}") for out, _, kind in specs],
        *[F.col(f"_b_{out}") for out, _, _ in specs])
    supers = blocks.groupBy(*keys, "_super").agg(
        *[agg(kind, f"_b_{out}").alias(f"_s_{out}") for out, _, kind in specs])
    earlier_supers = Window.partitionBy(*keys).orderBy("_super").rowsBetween(Window.unboundedPreceding, -1)
    supers = supers.select(*keys, "_super", *[
        agg(kind, f"_s_{out}").over(earlier_supers).alias(f"_sp_{out}") for out, _, kind in specs])
    carries = blocks.join(supers, on=keys + ["_super"], how="inner").select(
        *keys, BLOCK, *[combine(kind, F.col(f"_sp_{out}"), F.col(f"_bp_{out}")).alias(f"_c_{out}")
                        for out, _, kind in specs])
    result = staged.join(carries, on=keys + [BLOCK], how="inner")
    result = result.withColumns({out: combine(kind, F.col(f"_c_{out}"), agg(kind, f"_v_{out}").over(inside))
                                 for out, _, kind in specs})
    return result.drop(*[f"_v_{out}" for out, _, _ in specs], *[f"_c_{out}" for out, _, _ in specs])
