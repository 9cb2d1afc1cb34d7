"""Copies, near copies and mixes of small made-up documents, against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from barforge.llm import exact_dedup, mixing, simhash
from barforge.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, n_chars int, body string, row int"


def documents(spark, texts, schema=SCHEMA):
    """Made-up documents; the last two columns have names that operators use inside."""
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None, None, "x", i) for i, t in texts], schema)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(60)]
    out = list(base) + base[:20] + ["", None, " ", "", "one", "One", "two words", "word " * 30_000]
    for t in base[:25]:
        parts = t.split()
        parts[rng.randrange(len(parts))] = "changed"
        out.append("\n".join(parts))
    return list(enumerate(out))


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints, max_bits):
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


@pytest.mark.parametrize("max_bits", [2, 3])
def test_near_duplicates_equal_brute_force(spark, texts, max_bits):
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(documents(spark, texts), 3, max_bits).collect()}
    prints = {i: brute_fingerprint(t) for i, t in texts}
    labels = brute_components(prints, max_bits)
    assert got == {i: (f"{prints[i]:016x}", labels[i]) for i, _ in texts}
    assert len(set(labels.values())) < len(texts) - 20


def test_index_finds_every_pair_within_the_distance(spark):
    rng = random.Random(1)
    bits = {rng.getrandbits(64) for _ in range(60)}
    bits |= {b ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for b in list(bits)} | {b ^ 1 << 63 for b in list(bits)[:20]}
    rows = [(i, b - (1 << 64) if b >> 63 else b) for i, b in enumerate(sorted(bits))]
    got = {(r.a, r.b) for r in simhash.near_links(spark.createDataFrame(rows, "node long, bits long"), 2).collect()}
    assert got == {(i, j) for i, a in rows for j, b in rows if i < j and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}


def test_near_duplicates_keep_one_document_each(spark, texts):
    docs = documents(spark, texts)
    kept = simhash.drop_near_duplicates(docs, 3, 2)
    labels = brute_components({i: brute_fingerprint(t) for i, t in texts}, 2)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(labels.values())


def test_repeated_and_null_ids_keep_their_texts(spark):
    """Made-up texts: one id has two different ones, one of which another document repeats; two have no id."""
    same, own, third, fourth = ("the same words in two documents here", "a text of its own under a used id",
                                "nobody gave this long line any id", "and this other one has none either")
    rows = [(1, same), (2, same), (2, own), (None, third), (None, fourth), (None, third)]
    docs = spark.createDataFrame([(i, t, "web") for i, t in rows], "doc_id long, text string, source string")
    got = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert sorted(got.values(), key=str) == [1, 1, 2, None, None]
    kept = simhash.drop_near_duplicates(docs)
    texts = [(1, same), (2, own), (None, fourth), (None, third)]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(texts, key=str)
    mixed = mixing.mixed_texts(kept, mixing.Mix(weights=(1.0,), block_words=1000))
    assert sorted(((r.doc_id, r.text) for r in mixed.collect()), key=str) == sorted(texts, key=str)


def test_components_of_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(500, i) for i in range(1000, 1200)]
    rows = [*chain, *hub, (7, 7), (9, 8), (8, 9)]
    random.Random(2).shuffle(rows)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(rows, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 500 for i in [500, *range(1000, 1200)]}, 8: 8, 9: 8}


def test_exact_copies_equal_brute_force(spark, texts):
    groups = defaultdict(list)
    for i, t in texts:
        groups[t or ""].append(i)
    got = {r.doc_id: tuple(r)[1:] for r in exact_dedup.mark_copies(documents(spark, texts)).collect()}
    assert got == {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}


def test_exact_dedup_keeps_one_whole_row_of_each_text(spark, texts):
    docs = documents(spark, [*texts, *texts[:5]])
    kept = exact_dedup.drop_copies(docs)
    rows = {r.text: r for r in kept.collect()}
    assert kept.columns == docs.columns and kept.count() == len(rows) == len({t or "" for _, t in texts})
    assert all(r.row == r.doc_id == max(i for i, t in texts if (t or "") == r.text) for r in rows.values())


def test_targets_are_capped_and_reshared():
    assert mixing.targets([100, 100, 100], [5, 2, 1], 3) == [187.5, 75.0, 37.5]
    assert mixing.targets([10, 1000, 0], [5, 2, 1], 3) == [30, 980, 0]


def test_permutation_visits_every_block_once(spark):
    from pyspark.sql import functions as F

    for n in (1, 2, 97, 1000):
        got = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n).cast("long"), F.lit(3)).alias("x")).collect()
        order = [r.x for r in got]
        assert sorted(order) == list(range(n)) and (n < 97 or order != sorted(order))


def test_mix_meets_its_targets(spark, texts):
    texts = [(i, t) for i, t in texts if not t or len(t) < 10_000]
    mix = mixing.Mix(block_words=8, shard_slots=256)
    docs = documents(spark, texts)
    rows = mixing.mix_shares(docs, mix).collect()
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts}
    assert {r.doc_id: r["size"] for r in rows} == size
    assert all(r.taken <= 3 * r["size"] for r in rows)
    by_source = defaultdict(list)
    for r in rows:
        by_source[r.source_size, r.target].append(r.taken)
    assert sum(t for _, t in by_source) == pytest.approx(sum(size.values()))
    assert all(abs(sum(taken) - target) <= 0.05 * target + 16 for (_, target), taken in by_source.items())
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_shares(docs, mix).collect()))


def test_rows_without_or_with_one_id_are_mixed_apart(spark):
    """Made-up rows without an id or with the same one: each is taken at most three times, and all words taken are reported."""
    rows = [(None if i % 2 else 7, " ".join(["word"] * (i + 1)), "a" if i < 20 else "b") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_shares(docs, mixing.Mix(block_words=4)).collect()
    assert sorted(r["size"] for r in got) == list(range(1, 41)) and all(r.taken <= 3 * r["size"] for r in got)
    assert sum(r.taken for r in got) == pytest.approx(820, rel=0.1)


def test_mixed_texts_are_parts_of_their_documents(spark, texts):
    mix, docs = mixing.Mix(block_words=50), documents(spark, texts)
    mixed, of_doc = mixing.mixed_texts(docs, mix), dict(texts)
    rows = mixed.collect()
    taken = defaultdict(int)
    for r in rows:
        assert r.text in of_doc[r.doc_id] and r.row == r.doc_id
        taken[r.doc_id] += len(r.text.split())
    assert mixed.columns == docs.columns
    assert taken == {r.doc_id: r.taken for r in mixing.mix_shares(docs, mix).collect() if r.taken}


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (simhash.near_duplicates(none), simhash.drop_near_duplicates(none), exact_dedup.mark_copies(none),
                   exact_dedup.drop_copies(none), mixing.mix_shares(none), mixing.mixed_texts(none)):
        assert result.count() == 0


def test_nulls_in_every_column(spark):
    rows = [(None, None, None, None, None, None), (None, "a b c d", None, None, None, None), (3, "a b c d", None, None, None, None),
            (3, "a b c d", None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert [r.component_id for r in simhash.near_duplicates(docs).orderBy("fingerprint").collect()].count(3) == 3
    assert exact_dedup.mark_copies(docs).count() == 4
    assert exact_dedup.drop_copies(docs).count() == 2
    assert mixing.mix_shares(docs).count() == 4
    assert mixing.mixed_texts(docs).count() > 0


def test_fingerprint_lists_are_never_broadcast(spark):
    """The lists are far larger than the small table that they are made from."""
    prints = spark.range(1000).select(F.col("id").alias("node"), F.col("id").alias("bits"))
    plan = simhash.near_links(prints, 2)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert "Broadcast" not in plan
