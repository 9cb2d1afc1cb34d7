"""Find broken turns in conversations and repair them at the least cost.

A repaired conversation may start with a system turn and goes on in pairs of a
user's and an assistant's turn.  Turns are kept, given another role or deleted,
and empty ones are inserted.  How much is left to pay after each turn, for
every state that the conversation may be in, is a vector of four costs.  Less
its smallest entry there are only a few such vectors, so the step over any
block of a few turns is looked up in a table made once (the method of Four
Russians).  Blocks are looked up from the last to the first; then they are
expanded the other way, where among equally cheap edits the first in the
alphabet is taken.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from barforge.llm.shared import digest_in_order, join_totals
from barforge.operators.series import number_rows
from barforge.session import materialize

SPACES = r"\x20\x09-\x0D"
NO_TURN = -(1 << 40)
TURN_BUCKET = 4096
PIECE = 4096
DIGEST_RUN = 256

# States by what was written last: nothing, a system turn, a user's, an assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"u": "user", "a": "assistant"}
FOLLOWS = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
NEXT_ROLE = "uuau"
INSERT, REROLE, DELETE, TRUNCATED = 2, 2, 3, 1
# A turn as one character: first letter of its role (another one: -), in capitals if it is truncated; x: must go; a space fills up blocks.
SYMBOLS = "sua-SUA+x "
BLOCK_TURNS = 4


def _turn_edits(symbol: str, state: int):
    """Edits of one turn in a state, without insertions: letter with role, cost, next state."""
    if symbol == " ":
        yield "", 0, state
        return
    yield "D", DELETE, state
    if symbol == "x":
        return
    extra = TRUNCATED if symbol in "SUA+" else 0
    kept = FOLLOWS.get(symbol.lower(), {}).get(state)
    if kept is not None:
        yield "K", extra, kept
    role = NEXT_ROLE[state]
    yield f"R{role}", REROLE + extra, FOLLOWS[role][state]


def _with_insertions(costs: list[int]) -> tuple[int, ...]:
    """Costs when turns may be inserted first; two insertions lead back to where one began."""
    after = [FOLLOWS[role][state] for state, role in enumerate(NEXT_ROLE)]
    once = [min(c, INSERT + costs[a]) for c, a in zip(costs, after)]
    return tuple(min(c, INSERT + once[a]) for c, a in zip(costs, after))


class RepairTable:
    """Steps from the costs after a block of turns to those before it, for every block and every vector of costs."""

    def __init__(self, block: int = BLOCK_TURNS):
        self.block = block
        high = 1 << 20
        end = _with_insertions([0, high, high, 0])
        self.vectors, self.known = [end], {end: 0}
        steps = []
        for vector in self.vectors:
            row = []
            for symbol in SYMBOLS:
                before = self.before(symbol, vector)
                least = min(before)
                reduced = tuple(c - least for c in before)
                if reduced not in self.known:
                    self.known[reduced] = len(self.vectors)
                    self.vectors.append(reduced)
                row.append((self.known[reduced], least))
            steps.append(row)
        self.steps = np.array(steps)
        self.expanded: dict[tuple[str, int, int], tuple[str, int]] = {}

    @staticmethod
    def before(symbol: str, after: tuple[int, ...]) -> tuple[int, ...]:
        return _with_insertions([min(cost + after[state] for _, cost, state in _turn_edits(symbol, own)) for own in range(4)])

    @cached_property
    def blocks(self) -> dict[str, list[tuple[int, int]]]:
        """Vector before a block and the cost taken out of it, by the block's symbols and the number of the vector after it."""
        names, (vectors, least) = list(SYMBOLS), (self.steps[:, :, 0].T, self.steps[:, :, 1].T)
        first_vectors, first_least = vectors, least
        for _ in range(self.block - 1):
            names = [s + n for s in SYMBOLS for n in names]
            least = np.concatenate([least + first_least[i][vectors] for i in range(len(SYMBOLS))])
            vectors = np.concatenate([first_vectors[i][vectors] for i in range(len(SYMBOLS))])
        return {n: list(zip(v, c)) for n, v, c in zip(names, vectors.tolist(), least.tolist())}

    def _expand(self, symbols: str, state: int, after: int) -> tuple[str, int]:
        """Cheapest edits of a block that starts in a state, and the state it ends in; of equal ones the first in the alphabet."""
        key = (symbols, state, after)
        if key in self.expanded:
            return self.expanded[key]
        costs = [self.vectors[after]]
        for symbol in reversed(symbols):
            costs.append(self.before(symbol, costs[-1]))
        edits = []
        for symbol, here, later in zip(symbols, reversed(costs), reversed(costs[:-1])):
            text, done = "", False
            while not done:
                role = NEXT_ROLE[state]
                choices = [(edit, to, True) for edit, cost, to in _turn_edits(symbol, state) if cost + later[to] == here[state]]
                if INSERT + here[FOLLOWS[role][state]] == here[state]:
                    choices.append((f"I{role}", FOLLOWS[role][state], False))
                edit, state, done = min(choices)
                text += edit
            edits.append(text)
        self.expanded[key] = ",".join(e for e, s in zip(edits, symbols) if s != " "), state
        return self.expanded[key]

    def repair(self, symbols: str) -> tuple[int, str]:
        """Least cost, and the edits of every turn, comma-separated, with those after the last turn at the end.

        Edits are K(eep), D(elete), R(erole) and I(nsert), the last two followed by the new role's first letter.
        """
        blocks = [symbols[i:i + self.block].ljust(self.block) for i in range(0, len(symbols), self.block)]
        vector, cost, after = 0, 0, []
        for block in reversed(blocks):
            after.append(vector)
            vector, least = self.blocks[block][vector]
            cost += least
        cost += self.vectors[vector][NOTHING]
        state, edits = NOTHING, []
        for block, vector in zip(blocks, reversed(after)):
            text, state = self._expand(block, state, vector)
            edits.append(text)
        tail = ""
        while state in (SYSTEM, USER):
            role = NEXT_ROLE[state]
            tail, state = tail + f"I{role}", FOLLOWS[role][state]
        return cost, ",".join([*edits, tail])


def find_faults(turns: DataFrame) -> DataFrame:
    """Every turn with ``rn``, its place in the conversation from 0, and its first ``fault``, if any.

    ``blank``: nothing but white space; ``duplicate``: role and text seen
    earlier in the conversation; ``truncated``: the last character before any
    white space is none of ``.!?``.  ``turns`` has ``conv_id, turn, role,
    text``, taken in order of ``turn`` (null first; equal ones by role and
    text).  A null role or text is an empty one, rows without a ``conv_id``
    are left out, and other columns are ignored.
    """
    filled = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    bucket = F.coalesce(F.floor(F.col("turn") / TURN_BUCKET), F.lit(NO_TURN))
    numbered = materialize(number_rows(filled, ["conv_id"], ["turn", "role", "text"], bucket=bucket, n=None).withColumn(
        "said", F.md5(F.concat_ws("\n", F.octet_length("role"), "role", "text"))))
    said = numbered.groupBy("conv_id", "said").agg(F.min("rn").alias("first"), F.count(F.lit(1)).alias("n"))
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    fault = F.when(~F.col("text").rlike(f"[^{SPACES}]"), "blank").when(F.col("rn") > F.col("first"), "duplicate").when(
        ~last.isin(".", "!", "?"), "truncated")
    return join_totals(numbered, said, ["conv_id", "said"], "n").select("conv_id", "turn", "rn", "role", "text", fault.alias("fault"))


def plan_repairs(faults: DataFrame) -> DataFrame:
    """Per conversation the least ``cost`` of a repair, the ``edits`` of its turns (see ``RepairTable.repair``) and ``illegal``.

    ``illegal`` counts neighbours, before the repair, whose roles may not
    follow each other.  ``faults`` comes from ``find_faults``.  Turns travel
    as one character each, gathered in pieces first, so that even a long
    conversation takes less room than its edits.
    """
    letter = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("-")
    fault = F.col("fault")
    symbol = F.when(fault.isin("blank", "duplicate"), "x").when(fault == "truncated", F.translate(letter, "sua-", "SUA+")).otherwise(letter)
    texts = [F.array_join(f"parts.{c}", "").alias(c) for c in ("symbol", "letter")]
    turns = faults.select("conv_id", F.floor(F.col("rn") / PIECE).alias("piece"), F.struct("rn", symbol.alias("symbol"), letter.alias("letter")).alias("part"))
    pieces = turns.groupBy("conv_id", "piece").agg(F.sort_array(F.collect_list("part")).alias("parts")).select(
        "conv_id", F.struct("piece", *texts).alias("part"))
    whole = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts")).select("conv_id", *texts)

    def plan(batches):
        table = RepairTable()
        for batch in batches:
            found = [table.repair(s) for s in batch.column("symbol").to_pylist()]
            illegal = [sum(a + b not in ("su", "ua", "au") for a, b in zip(t, t[1:])) for t in batch.column("letter").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array([c for c, _ in found], pa.int64()), pa.array([e for _, e in found], pa.string()), pa.array(illegal, pa.int64())],
                ["conv_id", "cost", "edits", "illegal"])

    return whole.mapInArrow(plan, "conv_id long, cost long, edits string, illegal long")


def repaired_turns(faults: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after repair: ``conv_id, place, role, text``; ``place`` rises along a conversation but may skip numbers."""
    edits = plans.select("conv_id", F.posexplode(F.split("edits", ",")).alias("rn", "own")).select(
        "conv_id", F.col("rn").cast("long"), F.posexplode(F.regexp_extract_all("own", F.lit("[A-Z][ua]?"), F.lit(0))).alias("step", "edit")).where("edit <> 'D'")
    role = F.when(F.endswith("edit", F.lit("u")), ROLES["u"]).when(F.endswith("edit", F.lit("a")), ROLES["a"])
    inserted = F.startswith("edit", F.lit("I"))
    same = edits.join(faults.select("conv_id", "rn", "role", "text"), ["conv_id", "rn"], "left")
    return same.select("conv_id", (F.col("rn") * 4 + F.col("step")).alias("place"), F.coalesce(role, "role").alias("role"),
                       F.when(inserted, "").otherwise(F.col("text")).alias("text"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair all conversations (see ``find_faults`` for the rows): a report on each, and the repaired turns.

    The report has ``conv_id``; ``gaps``, the turn numbers missing between the
    smallest and largest; how many turns are ``blank``, ``duplicate`` and
    ``truncated`` and how many neighbours ``illegal``; ``cost`` and ``audit`` of
    the repair, one letter per edit; and ``repaired_sha256``, the digest of
    ``role:text`` of all repaired turns, joined by line feeds.
    """
    faults = materialize(find_faults(turns))
    plans = materialize(plan_repairs(faults))
    different = faults.groupBy("conv_id", "turn").agg(*[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    counts = different.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
        *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")])
    repaired = repaired_turns(faults, plans)
    digests = digest_in_order(repaired.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line")), ["conv_id"], "place", "line", "\n", DIGEST_RUN)
    report = counts.join(plans, "conv_id").join(digests, "conv_id", "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.translate("edits", ",ua", "").alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
    return report, repaired
