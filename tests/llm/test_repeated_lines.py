"""Lines shared by documents, against brute force and DuckDB on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import duckdb
import pandas as pd
import pytest

from barforge.llm.repeated_lines import REMAINING_TEXTS_SQL, drop_repeated_lines

SCHEMA = "doc_id long, text string, line string, gone int, n_lines string"


@pytest.fixture(scope="module")
def texts():
    """Made-up documents that share a notice, in other cases and with other spaces, and lines that nearly reach the limits."""
    rng = random.Random(2)
    shared = ["All rights reserved by nobody", "ALL RIGHTS reserved by nobody\t", "ÉTÉ all rights reserved", "été all rights reserved",
              "exactly twenty chars", "nineteen characters", "in two documents only, this one"]
    out = []
    for i in range(80):
        lines = [f"own line {i} number {k} of this text" for k in range(rng.randint(0, 5))] + rng.choices(shared[:6], k=rng.randint(0, 4))
        rng.shuffle(lines)
        out.append((i, "\n".join(lines)))
    long = "\n".join(["Exactly Twenty Chars", "x" * 40] * 20_000)
    return out + [(100, shared[6]), (101, shared[6] + "\n" + shared[6]), (102, None), (103, ""), (104, "\n\n"), (105, long)]


def brute(texts, min_chars=20, min_docs=3):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))

    holders = defaultdict(set)
    for i, t in texts:
        for line in (t or "").split("\n"):
            holders[key(line)].add(-1 if i is None else i)
    out = []
    for i, t in texts:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == (-1 if i is None else i)]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def result(spark, texts):
    docs = spark.createDataFrame([(i, t, "line", 1, "old") for i, t in texts], SCHEMA)
    got = drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "line", "gone", "n_lines", "n_dropped"]
    return sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in got.collect()), key=str)


def test_equals_brute_force_and_sql(spark, texts):
    got = result(spark, texts)
    assert got == brute(texts)
    con = duckdb.connect()
    con.register("documents", pd.DataFrame(texts, columns=["doc_id", "text"]))
    expected = sorted((r for r in con.execute(REMAINING_TEXTS_SQL).fetchall()), key=str)
    assert sorted(((i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, n, d, t in got), key=str) == expected


def test_repeated_rows_and_null_ids(spark, texts):
    odd = texts[:40] + texts[:10] + [(None, t) for _, t in texts[:5]] + [(3, "exactly twenty chars")]
    assert result(spark, odd) == brute(odd)


def test_no_documents(spark):
    assert result(spark, []) == []
