"""Vector search against brute force, and exact round trips of token ids and pieces."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from barforge.llm import code_search, pieces, token_files
from barforge.sources.tables import read_table

ODD = ["", None, " ", "  a  b ", "漢字かな 😀 \n\n x\t y", "a" * 300, "1234.5 !!! --- ===", "a\x1c b\x85 c d", "<|endoftext|> x", "it's they'll", "long word " * 20_000]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def rows(spark, sf001):
    texts = [r.text for r in read_table(spark, sf001, "documents").select("text").limit(300).collect()] + ODD
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    random.Random(0).shuffle(rows)
    return rows


@pytest.mark.parametrize("block_rows", [100, 16384])
def test_search_recalls_true_neighbours(spark, sf001, block_rows):
    vectors = read_table(spark, sf001, "embeddings")
    got = code_search.nearest(vectors, F.col("vec_id") % 20 == 0, k=20, block_rows=block_rows).collect()
    kept = [(r.vec_id, r.embedding) for r in vectors.collect() if r.embedding and any(r.embedding)]
    ids, x = np.array([i for i, _ in kept]), np.array([v for _, v in kept])
    hits = total = 0
    for q in [i for i in ids if i % 20 == 0]:
        scores = x @ x[ids == q][0]
        scores[ids == q] = -np.inf
        true = ids[np.lexsort((ids, -scores))[:20]]
        found = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in found] == list(range(1, 21))
        assert all(r.score == pytest.approx(scores[ids == r.vec_id][0], abs=1e-12) for r in found)
        hits, total = hits + len(set(true) & {r.vec_id for r in found}), total + 20
    assert hits >= 0.9 * total


def test_search_of_odd_vectors(spark):
    """Ties go to smaller ids; vectors without direction take no part; few candidates are all returned."""
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 0.0]) for i in range(5)] + [(9, [0.0, 2.0]), (10, None), (11, [0.0, 0.0]), (12, [nan, 1.0]), (13, [inf, 1.0]), (14, [None, 1.0]), (15, []), (4, [1.0, 0.0])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, block string")
    got = code_search.nearest(frame, F.col("vec_id").isin(0, 10, 11), k=20).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in got] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, 1.0), (0, 4, 4, 1.0), (0, 5, 4, 1.0), (0, 6, 9, 0.0)]
    assert code_search.nearest(frame.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("short", [0, 13, 39])
def test_a_short_vector_removes_no_others(spark, short):
    """Whichever vector is drawn first for the codebook, those of the usual length are searched."""
    rows = [(i, [1.0] if i == short else [1.0, float(i)]) for i in range(40)]
    got = code_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.lit(True), k=3)
    assert {r.query_id for r in got.collect()} == set(range(40)) - {short}


def test_probing_finds_every_code_in_the_radius():
    rng = np.random.default_rng(2)
    codes = rng.integers(0, 256, (2000, 8), np.uint8)
    codes[:200] = codes[0] ^ (1 << rng.integers(0, 8, (200, 8))).astype(np.uint8) * (rng.random((200, 8)) < 0.5)
    index = code_search.CodeIndex(codes)
    for radius in (0, 3, 8, 13, 24, 64):
        true = np.flatnonzero(np.bitwise_count(codes ^ codes[0]).sum(axis=1) <= radius)
        assert index.within(codes[0], radius).tolist() == true.tolist()


@pytest.mark.parametrize("count", [0, 1, 100, 8192, 8193, 300_000])
def test_sections_decode_whole_and_by_block(count):
    ids = (np.random.default_rng(count).zipf(1.2, count) % 200_000).astype(np.uint32)
    data = token_files.encode_section(ids)
    assert (token_files.decode_section(data) == ids).all() and len(token_files.decode_section(data)) == count
    if count > 20_000:
        size = token_files.BLOCK_IDS
        assert (token_files.decode_section(data, 2, 4) == ids[2 * size:4 * size]).all()
        damaged = bytearray(data)
        damaged[-1000] ^= 1
        with pytest.raises(ValueError, match="damaged"):
            token_files.decode_section(bytes(damaged))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_files_hold_the_tokenizers_ids(spark, rows, folder, tmp_path, name):
    from tokenizers import Tokenizer

    path = os.path.join(folder, name)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, part int").repartition(5)
    token_files.write_token_files(docs, str(tmp_path / "ids"), open(path).read(), 2)
    got = [tuple(r) for r in token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()]
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    for doc_id, text in sorted(rows):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert got == expected


def test_token_files_of_an_empty_table(spark, folder, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, str(tmp_path / "ids"), open(os.path.join(folder, "byte_bpe_50k.json")).read(), 2)
    assert token_files.read_token_files(spark, str(tmp_path / "ids")).count() == 0


def test_long_text_without_spaces(folder):
    """Made-up unspaced text: ids equal the library's, and a million letters take seconds."""
    import time

    from sentencepiece import SentencePieceProcessor

    model = open(os.path.join(folder, "piece_bpe_32k.model"), "rb").read()
    own, processor, rng = pieces.PieceModel(model), SentencePieceProcessor(model_proto=model), random.Random(4)
    for word in ["".join(rng.choices("etaoinshrdlu", k=n)) for n in (257, 300, 5000)] + ["ab" * 2000, "漢字かな" * 300, "a" * 1001]:
        ids = b"".join(own.encode_words(own.split(word)))
        assert np.frombuffer(ids, "<i4").tolist() == processor.encode(word)
    long, begun = "".join(rng.choices("etaoinshrdlu", k=1_000_000)), time.time()
    assert own.decode(np.frombuffer(b"".join(own.encode_words(own.split(long))), "<i4")) == long
    assert time.time() - begun < 60


def as_unigram(model: bytes) -> bytes:
    """The same pieces and scores as a unigram model: the first model type setting is changed."""
    assert model.count(b"\x18\x02") >= 1
    for at in (i for i in range(len(model)) if model[i:i + 2] == b"\x18\x02"):
        changed = model[:at + 1] + b"\x01" + model[at + 2:]
        try:
            if pieces.PieceModel(changed).kind == pieces.UNIGRAM:
                return changed
        except Exception:
            continue
    raise AssertionError("no model type found")


@pytest.mark.parametrize("unigram", [False, True])
def test_pieces_equal_the_librarys_and_decode_back(spark, rows, folder, unigram):
    from sentencepiece import SentencePieceProcessor

    model = open(os.path.join(folder, "piece_bpe_32k.model"), "rb").read()
    model = as_unigram(model) if unigram else model
    processor = SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, ids int")
    got = {r.doc_id: r for r in pieces.decode_ids(pieces.encode_texts(docs, model), model).collect()}
    assert len(got) == len(rows)
    score = lambda ids: sum(processor.get_score(i) for i in ids)
    for doc_id, text in rows:
        assert got[doc_id].text == (text or "")
        expected = processor.encode(text or "")
        # The library adds up unigram scores in single precision, so its path may be a little worse than the best.
        assert score(got[doc_id].ids) >= score(expected) if unigram else got[doc_id].ids == expected
    assert pieces.encode_texts(docs.limit(0), model).count() == 0
