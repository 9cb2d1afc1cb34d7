"""Language-model scores from a log-frequency Bloom filter.

Counts of words and word pairs are quantised to logarithmic levels.  A pair of
level ``q`` is put into a Bloom filter ``q`` times, once with each level up to
its own; its count is read back by probing level after level until a probe
fails.

Texts are turned into chunks once: a sorted vocabulary of word hashes and a
code per word.  The different words and pairs of every chunk are cut into
ranges of hashes.  One task per range merges their counts, builds the range's
segment of the filter and probes it for all pairs of the range, whichever text
they are from.  Only what was found returns to the chunks, so the filter may
grow with the corpus while no task holds more than a segment of it, and
neither the vocabulary nor a frequent word meets in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from barforge.llm.words import WordHasher, mix, slices, text_buffers
from barforge.session import materialize

END = np.uint64(0x5BD1E9955BD1E995)
CHUNK_WORDS = 1 << 20
RANGE_WORDS = 1 << 21
PAIR = np.uint64(0x2545F4914F6CDD1D)
LEVEL = np.uint64(0x9FB21C651E98DF25)


@dataclass(frozen=True)
class FilterSettings:
    """Quantisation and density of the filter, and how much a word pair weighs in the smoothing."""

    base: float = 1.5
    bits_per_entry: int = 12
    probes: int = 5
    pair_weight: float = 0.3

    def levels(self, counts: np.ndarray) -> np.ndarray:
        """Level of each count: 0 for none, 1 for one, then one more for every factor ``base``."""
        return np.where(counts > 0, 1 + np.floor(np.log(np.maximum(counts, 1)) / np.log(self.base) + 1e-9), 0).astype(np.int64)

    def smallest(self) -> np.ndarray:
        """Smallest count of each level up to 2**62."""
        return np.r_[0.0, np.ceil(self.base ** np.arange(int(62 / np.log2(self.base))) - 1e-9)]


def _pack(values: np.ndarray) -> bytes:
    """Numbers as byte planes, which compress well when the numbers are sorted or small."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def _unpack(data: bytes, dtype) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).reshape(-1).view(dtype)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def word_chunks(docs: DataFrame, training: Column) -> DataFrame:
    """Texts as chunks of about a million word codes, each text followed by an end.

    Columns: ``chunk``, and per text ``doc_ids, training, lengths``; then the
    chunk's sorted ``vocabulary`` of word hashes and the ``codes`` of its words.
    """
    schema = pa.schema([("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("training", pa.list_(pa.bool_())),
                        ("lengths", pa.list_(pa.int64())), ("vocabulary", pa.binary()), ("codes", pa.binary())])

    def encode(batches):
        from pyspark import TaskContext

        hasher, number = WordHasher(), TaskContext.get().partitionId() << 32
        ids, trained, lengths, words, held = [], [], [], [], 0

        def flush():
            vocabulary, codes = np.unique(np.concatenate(words), return_inverse=True)
            return _batch([(number, ids, trained, np.concatenate(lengths), _pack(vocabulary), _pack(codes.astype(np.uint32)))], schema)

        for batch in batches:
            offsets, data = text_buffers(batch.column(1))
            for a, b in slices(offsets):
                hashes, counts = hasher.hash_words(offsets[a:b + 1], data)
                stream = np.full(len(hashes) + b - a, END)
                stream[np.arange(len(hashes)) + np.repeat(np.arange(b - a), counts)] = hashes
                ids += batch.column(0)[a:b].to_pylist()
                trained += batch.column(2)[a:b].to_pylist()
                lengths.append(counts + 1)
                words.append(stream)
                held += len(stream)
                if held >= CHUNK_WORDS:
                    yield flush()
                    number += 1
                    ids, trained, lengths, words, held = [], [], [], [], 0
        if held:
            yield flush()

    return docs.select("doc_id", "text", F.coalesce(training, F.lit(True)).alias("training")).mapInArrow(
        encode, "chunk long, doc_ids array<long>, training array<boolean>, lengths array<long>, vocabulary binary, codes binary")


def _pairs(words: np.ndarray) -> np.ndarray:
    """Hash of each word with the one before it; an end comes before the first."""
    return mix(np.r_[END, words[:-1]] * PAIR + words)


def _counted_ranges(chunks: DataFrame, bits: int) -> DataFrame:
    """Different words and pairs of every chunk with their training counts, cut into ``2**bits`` ranges of hashes."""
    schema = pa.schema([("part", pa.int64()), ("chunk", pa.int64()), ("pairs", pa.bool_()), ("keys", pa.binary()), ("counts", pa.binary())])
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)

    def count(batches):
        for batch in batches:
            for row in batch.to_pylist():
                vocabulary, codes = _unpack(row["vocabulary"], np.uint64), _unpack(row["codes"], np.uint32)
                known = np.repeat(np.array(row["training"], bool), row["lengths"])
                pairs, place = np.unique(_pairs(vocabulary[codes]), return_inverse=True)
                for of_pairs, keys, codes in ((False, vocabulary, codes), (True, pairs, place)):
                    counts = np.bincount(codes[known], minlength=len(keys)).astype(np.uint32)
                    cuts = np.r_[0, np.searchsorted(keys, edges), len(keys)]
                    yield _batch([(part, row["chunk"], of_pairs, _pack(keys[a:b]), _pack(counts[a:b]))
                                  for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a], schema)

    return chunks.mapInArrow(count, "part long, chunk long, pairs boolean, keys binary, counts binary")


def positions(keys: np.ndarray, level: int, probe: int, size: int) -> np.ndarray:
    """Bit of the ``probe``-th hash of n-grams at a level."""
    h = mix(keys + np.uint64(level * int(LEVEL) & (1 << 64) - 1))
    return (((h & np.uint64(0xFFFFFFFF)) + np.uint64(probe) * ((h >> np.uint64(32)) | np.uint64(1))) % np.uint64(size)).astype(np.int64)


def filter_segment(keys: np.ndarray, levels: np.ndarray, settings: FilterSettings) -> np.ndarray:
    """Bits of a range's n-grams, packed: ``bits_per_entry`` for every level of each of them."""
    size = -(-int(levels.sum()) * settings.bits_per_entry // 8) * 8
    segment = np.zeros(size, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        own = keys[levels >= level]
        for i in range(settings.probes):
            segment[positions(own, level, i, size)] = True
    return np.packbits(segment, bitorder="little")


def probe_levels(segment: np.ndarray, keys: np.ndarray, settings: FilterSettings) -> np.ndarray:
    """Level of each n-gram, found by probing upwards until a probe fails."""
    found, level = np.zeros(len(keys), np.uint8), 1
    alive = np.arange(len(keys)) if len(segment) else np.zeros(0, np.int64)
    while len(alive):
        for i in range(settings.probes):
            at = positions(keys[alive], level, i, 8 * len(segment))
            alive = alive[(segment[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1]
        found[alive] = level
        level += 1
    return found


def _merged(rows: list[dict]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """All keys of some rows, their total counts, and each row's keys as places among them."""
    if not rows:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), []
    keys = [_unpack(r["keys"], np.uint64) for r in rows]
    merged, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(place, weights=np.concatenate([_unpack(r["counts"], np.uint32) for r in rows])).astype(np.int64)
    return merged, totals, np.split(place, np.cumsum([len(k) for k in keys])[:-1])


def merged_counts(chunks: DataFrame, settings: FilterSettings, bits: int) -> DataFrame:
    """What the corpus holds of every chunk's words and pairs, range by range.

    Rows with a ``chunk`` hold the exact ``totals`` of its words or the
    ``levels`` that the filter gives for its pairs, in order of hashes.  One
    more row per range counts the training words: ``types``, those seen
    ``once`` and ``twice``, and all ``words``.
    """
    names = ("part", "chunk", "totals", "levels", "types", "once", "twice", "words")
    types = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), *[pa.int64()] * 4)
    schema = pa.schema(list(zip(names, types)))

    def merge(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        part, words, pairs = rows[0]["part"], [r for r in rows if not r["pairs"]], [r for r in rows if r["pairs"]]
        _, totals, places = _merged(words)
        out = [(part, r["chunk"], _pack(totals[p]), *[None] * 5) for r, p in zip(words, places)]
        out.append((part, None, None, None, *[int(n) for n in ((totals > 0).sum(), (totals == 1).sum(), (totals == 2).sum(), totals.sum())]))
        keys, totals, places = _merged(pairs)
        levels = probe_levels(filter_segment(keys, settings.levels(totals), settings), keys, settings)
        out += [(part, r["chunk"], None, levels[p].tobytes(), *[None] * 4) for r, p in zip(pairs, places)]
        return pa.Table.from_batches([_batch(out, schema)])

    return _counted_ranges(chunks, bits).groupBy("part").applyInArrow(
        merge, "part long, chunk long, totals binary, levels binary, types long, once long, twice long, words long")


def score_texts(docs: DataFrame, training: Column, settings: FilterSettings = FilterSettings()) -> DataFrame:
    """Log-probabilities of all texts under a model of the training ones.

    Returns ``doc_id, training, n_tokens, n_known, train_tokens, base_score,
    score``.  Words are lower-cased and followed by one end per text.
    ``base_score`` is the unigram log10 probability with 0.1 added to every
    exact count.  ``score`` interpolates the share of a word after the one
    before it, as read from the filter, and its share of all words.  The share
    of training words seen once is left to unknown words; it is divided by an
    estimate of how many different ones there are (Chao's, from the words seen
    once and twice), so made-up words are as unlikely as they should be.
    Counts of pairs are rounded down, so the probabilities of all words after
    a context sum to at most one but for the filter's false positives.  Null
    and empty texts consist of the end alone; a null ``training`` counts as
    true; without training texts every word is unknown and has probability
    one half.
    """
    chunks = materialize(word_chunks(docs, training))
    total = chunks.select(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))).first()[0] or 0
    bits = max(4, (total // RANGE_WORDS).bit_length())
    merged = materialize(merged_counts(chunks, settings, bits))
    types, once, twice, words = (v or 0 for v in merged.agg(*[F.sum(c) for c in ("types", "once", "twice", "words")]).first())
    unseen = max(once, 1) / words if words > once else 0.5
    unknown = unseen / max(1.0, once ** 2 / (2 * max(twice, 1)))
    smallest = settings.smallest()
    scored = pa.schema([("doc_id", pa.int64()), ("training", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                        ("base_score", pa.float64()), ("score", pa.float64())])

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        row, found = texts.to_pylist()[0], sorted(found.to_pylist(), key=lambda r: r["part"])
        vocabulary, codes = _unpack(row["vocabulary"], np.uint64), _unpack(row["codes"], np.uint32)
        exact = np.concatenate([_unpack(r["totals"], np.int64) for r in found if r["totals"] is not None])
        levels = np.concatenate([np.frombuffer(r["levels"], np.uint8) for r in found if r["levels"] is not None])
        together = smallest[levels][np.unique(_pairs(vocabulary[codes]), return_inverse=True)[1]]
        context = exact[np.r_[np.searchsorted(vocabulary, END), codes[:-1]]]
        weight = np.where(context > 0, settings.pair_weight, 0.0)
        single = np.where(exact > 0, (1 - unseen) * exact / max(words, 1), unknown)[codes]
        scores = np.log10(weight * np.minimum(1.0, together / np.maximum(context, 1)) + (1 - weight) * single)
        base = np.log10((exact + 0.1) / (words + 0.1 * (types + 1)))
        lengths = np.array(row["lengths"])
        firsts = np.cumsum(lengths) - lengths
        return pa.Table.from_arrays([pa.array(c, f.type) for f, c in zip(scored, (
            row["doc_ids"], row["training"], lengths, np.add.reduceat((exact > 0)[codes], firsts, dtype=np.int64),
            np.add.reduceat(base[codes], firsts), np.add.reduceat(scores, firsts)))], schema=scored)

    own = merged.where("chunk is not null").select("chunk", "part", "totals", "levels")
    return chunks.groupBy("chunk").cogroup(own.groupBy("chunk")).applyInArrow(
        score, "doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double").select(
        "doc_id", "training", "n_tokens", "n_known", F.lit(words).cast("long").alias("train_tokens"), "base_score", "score")
