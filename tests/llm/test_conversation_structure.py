"""Trees of conversations' beginnings and repairs of their turns, against brute force on made-up conversations."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from functools import cache

import pytest

from barforge.llm.prefix_tree import prefix_tree
from barforge.llm.turn_repair import RepairTable, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, node long, depth int"


def turns_frame(spark, rows):
    """Made-up turns; the last two columns have names that the operators use inside."""
    return spark.createDataFrame([(*r, 1, 1) for r in rows], SCHEMA)


def in_order(rows):
    found = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            found[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [(r, t) for _, _, r, t in sorted(v)] for c, v in found.items()}


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_tree(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        has_child = {n[:-1] for n in members if n}
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = sorted(c for c in own if len(conversations[c]) == len(node))
        out.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                 sum(len(n) == len(node) + 1 for n in below), sum(n not in has_child for n in below), saved, digest(",".join(map(str, ends)))))
    return out


@pytest.mark.parametrize("band", [2, 8])
def test_tree_equals_brute_force(spark, band):
    rng = random.Random(3)
    rows = [(c, t, rng.choice("ua"), rng.choice(["é", "b", "bb", None])) for c in range(60) for t in range(rng.randint(0, 6))]
    rows += [(c, t, "user", "same") for c in range(100, 140) for t in range(4)]
    rows += [(c, t, "user", str(t % 3)) for c in (200, 201, 202) for t in range(45 + c % 2)]
    rows += [(5, None, None, None), (5, None, None, None), (None, 1, "user", "lost"), (6, 2, "user", "again"), (6, 2, "user", "again")]
    conversations = in_order(rows)
    conversations[-4] = []
    got = prefix_tree(turns_frame(spark, rows), spark.createDataFrame([(-4,), (100,), (None,)], "conv_id long"), band).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == brute_tree(conversations)


def test_tree_of_nothing(spark):
    assert prefix_tree(turns_frame(spark, [])).collect() == []


def cheapest(symbols):
    """Least cost and first audit of all ways to repair turns given as symbols (see ``SYMBOLS``), tried out one by one."""
    role_order = re.compile(r"(s?(ua)+)?")

    @cache
    def best(i, written):
        options = [(0, "")] if i == len(symbols) and role_order.fullmatch(written) else []
        state = written[-1:]
        if len(written) < 2 * len(symbols) + 4:
            role = "a" if state == "u" else "u"
            if len(written) - i < 3:
                options.append(tuple_add(2, "I", best(i, written + role)))
            if i < len(symbols):
                s = symbols[i]
                options.append(tuple_add(3, "D", best(i + 1, written)))
                if s != "x":
                    extra = 1 if s in "SUA+" else 0
                    options.append(tuple_add(2 + extra, "R", best(i + 1, written + role)))
                    if s not in "-+" and (not written if s.lower() == "s" else s.lower() == role):
                        options.append(tuple_add(extra, "K", best(i + 1, written + s.lower())))
        return min(options, default=(10**6, ""))

    def tuple_add(cost, letter, rest):
        return rest[0] + cost, letter + rest[1]

    return best(0, "")


def test_repairs_are_the_cheapest_and_first():
    table, rng = RepairTable(), random.Random(8)
    for n in range(1, 10):
        for _ in range(60):
            symbols = "".join(rng.choices("sssuuuaaa-SUA+x", k=n))
            cost, edits = table.repair(symbols)
            assert (cost, re.sub("[,ua]", "", edits)) == cheapest(symbols), symbols
            assert edits.count(",") == n


def test_conversations_are_repaired(spark):
    # Made-up turns with every kind of fault.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello there"), (1, 3, "assistant", "Hello."), (1, 4, "assistant", "Hello."),
            (2, None, "user", " \n"), (3, 7, None, None), (4, 0, "user", "A?"), (4, 1, "user", "B?"), (4, 1, "assistant", "C! \t"),
            (None, 0, "user", "No conversation.")] + [(5, t, "ua"[t % 2] + "x", f"{t}.") for t in range(9000)]
    report, repaired = repair_conversations(turns_frame(spark, rows))
    found = {r.conv_id: r for r in report.collect()}
    texts = defaultdict(list)
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.place)):
        texts[r.conv_id].append(f"{r.role}:{r.text}")
    assert set(found) == {1, 2, 3, 4, 5}
    assert texts[1] == ["system:Be kind.", "user:Hello there", "assistant:Hello."]
    assert texts[4] == ["user:A?", "assistant:C! \t", "user:B?", "assistant:"]
    assert tuple(found[1])[1:8] == (1, 0, 1, 1, 1, 4, "KKKD")
    assert tuple(found[2])[1:8] == (0, 1, 0, 0, 0, 3, "D")
    assert tuple(found[3])[1:8] == (0, 1, 0, 0, 0, 3, "D")
    assert found[5].audit == "K" * 9000 and found[5].cost == 0
    for c, r in found.items():
        assert r.repaired_sha256 == digest("\n".join(texts[c]))
    counts = Counter(len(re.findall("[KRI]", found[c].audit)) - len(texts[c]) for c in found)
    assert counts == {0: 5}


def test_nothing_to_repair(spark):
    report, repaired = repair_conversations(turns_frame(spark, []))
    assert report.collect() == [] and repaired.collect() == []
