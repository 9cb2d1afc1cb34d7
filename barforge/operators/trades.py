"""Short trades over a numbered bar table: where each possible entry exits, and which signals get a trade.

A symbol may carry signals for every bar, so the rule "one open trade at a time" is not walked along a whole
symbol in one task.  A trade lasts at most ``hold`` bars, so all that a block of bars needs to know of the past
is by how many bars the last trade reaches into it.  Each block is solved for all ``hold + 1`` answers at once,
the small table of blocks is walked to find which answer holds, and the blocks then pick their trades.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.operators.series import block_window, core_rows, with_halo

HOLD_BARS = 12
TARGET_PCT = 2.5
STOP_PCT = 1.0
TRADE_BLOCK = 256


def short_exits(numbered: DataFrame, keys: Sequence[str], hold: int = HOLD_BARS, target_pct: float = TARGET_PCT,
                stop_pct: float = STOP_PCT) -> DataFrame:
    """Per signal bar: entry on the next bar and the exit of a short opened there.

    The first later bar whose high is over ``stop_pct`` above the entry close stops the trade; the first whose
    close is ``target_pct`` or more below it takes the profit; a bar that does both stops.  Otherwise the trade
    ends at the last of ``hold`` bars.  Bars without all of these bars after them, and entries at a price that is
    not above 0, give no row.
    """
    w = block_window(keys)
    later = F.collect_list(F.struct("rn", "ts", "high", "close")).over(w.rowsBetween(2, hold + 1))
    rows = core_rows(with_halo(numbered, before=0, after=hold + 1).select(
        "*", F.lead("ts").over(w).alias("entry_ts"), F.lead("close").over(w).alias("entry_close"), later.alias("_later")))
    rows = rows.where((F.size("_later") == hold) & (F.col("entry_close") > 0))
    entry = F.col("entry_close")

    def stops(bar: Column) -> Column:
        return (bar["high"] - entry) / entry * 100 > stop_pct

    def pays(bar: Column) -> Column:
        return (entry - bar["close"]) / entry * 100 >= target_pct

    rows = rows.withColumn("_hit", F.get(F.filter("_later", lambda bar: stops(bar) | pays(bar)), F.lit(0)))
    end = F.coalesce(F.col("_hit"), F.element_at("_later", -1))
    reason = (F.when(F.col("_hit").isNull(), "time").when(stops(F.col("_hit")), "stop").otherwise("target"))
    rows = rows.select(*keys, "ts", (F.col("rn") + 1).alias("entry_rn"), "entry_ts", "entry_close",
                       end.alias("_end"), reason.alias("exit_reason"))
    price = F.when(F.col("exit_reason") == "stop", entry * (1 + stop_pct / 100)).otherwise(F.col("_end.close"))
    return rows.select("*", F.col("_end.rn").alias("exit_rn"), F.col("_end.ts").alias("exit_ts"),
                       price.alias("exit_price")).drop("_end")


def one_at_a_time(signals: DataFrame, keys: Sequence[str], hold: int = HOLD_BARS,
                  block_bars: int = TRADE_BLOCK) -> DataFrame:
    """Signals that get a trade when only one trade per key is open at a time.

    ``signals`` holds ``entry_rn`` and ``exit_rn`` (at most ``hold`` bars later), one row per key and entry.  In
    entry order, a signal is skipped unless its entry lies after the exit of the last trade.
    """
    keys = list(keys)
    block = F.floor(F.col("entry_rn") / block_bars).cast("long")
    rest = [F.col(c) for c in signals.columns if c not in (*keys, "entry_rn", "exit_rn")]
    blocks = signals.groupBy(*keys, block.alias("_b")).agg(
        F.sort_array(F.collect_list(F.struct("entry_rn", "exit_rn", F.struct(*rest).alias("rest")))).alias("_s"))

    def last_exit(before: Column) -> Column:
        return F.aggregate("_s", before, lambda last, s: F.when(s["entry_rn"] > last, s["exit_rn"]).otherwise(last))

    first_bar = F.col("_b") * block_bars
    answers = F.transform(F.sequence(F.lit(-1), F.lit(hold - 1)), lambda reach: last_exit(first_bar + reach))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in signals.select(*keys).schema) + ", _b long, _last long"

    def walk(table):
        table = table.sort_values("_b")
        last, found = -1, []
        for b, ends in zip(table["_b"], table["_ends"]):
            found.append(last)
            last = int(ends[max(last - b * block_bars, -1) + 1])
        return table[[*keys, "_b"]].assign(_last=found)

    before = blocks.select(*keys, "_b", answers.alias("_ends")).groupBy(*keys).applyInPandas(walk, schema)
    none = F.struct(F.col("_last").alias("last"), F.slice("_s", 1, 0).alias("taken"))
    taken = F.aggregate("_s", none, lambda acc, s: F.when(
        s["entry_rn"] > acc["last"],
        F.struct(s["exit_rn"].alias("last"), F.array_append(acc["taken"], s).alias("taken"))).otherwise(acc))
    trades = blocks.join(before, [*keys, "_b"]).select(*keys, F.explode(taken["taken"]).alias("_t"))
    return trades.select(*keys, "_t.entry_rn", "_t.exit_rn", "_t.rest.*")


def trade_report(ledger: DataFrame) -> DataFrame:
    """Per run: trades, win rate, mean return and profit factor (gains over losses; NULL without a loss)."""
    gain = F.sum(F.greatest("return_pct", F.lit(0.0)))
    loss = F.sum(F.greatest(-F.col("return_pct"), F.lit(0.0)))
    return ledger.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("trades"), (F.avg((F.col("return_pct") > 0).cast("double")) * 100).alias("win_rate_pct"),
        F.avg("return_pct").alias("mean_return_pct"), F.try_divide(gain, loss).alias("profit_factor"))
