"""Token ids in compact files that can be decoded in parallel.

Ids are coded with a range asymmetric numeral system.  A section of about a
million ids shares one frequency table.  It is cut into blocks of a fixed
number of ids, each coded on its own by interleaved lanes; a block's checkpoint
holds its place in the stream and its lanes' states, and a checksum of its ids.
Any block can be decoded alone, and all of them together as one array.
"""

from __future__ import annotations

import json
import re
import struct
import zlib
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from barforge.llm.memo import REMEMBERED, text_slices

SECTION_IDS = 1 << 20
BLOCK_IDS = 8192
LANES = 16
MAGIC = b"IDS1"
HEADER = "<4sQIB"
LOW = np.uint64(1 << 31)
HALF = np.uint64(32)
# White space as Unicode defines it: words are cut where it follows something else.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

# Parts that byte-level tokenizers encode on their own, for characters below LATIN_END.
LATIN_END = "\u0250"
PARTS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def _frequencies(counts: np.ndarray, bits: int) -> np.ndarray:
    """Counts scaled to a sum of ``2**bits``, none below one."""
    room = (1 << bits) - len(counts)
    scaled = 1 + counts * room // counts.sum()
    scaled[counts.argmax()] += (1 << bits) - scaled.sum()
    return scaled.astype(np.uint64)


def _slots(frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per slot of the scaled range: the symbol, its frequency and the slot's place within the symbol."""
    symbol = np.repeat(np.arange(len(frequencies)), frequencies.astype(np.int64))
    begin = np.cumsum(frequencies) - frequencies
    return symbol, frequencies[symbol], np.arange(len(symbol), dtype=np.uint64) - begin[symbol]


def encode_section(ids: np.ndarray) -> bytes:
    """Code ids of a vocabulary into one section; ``decode_section`` gives them back."""
    if not len(ids):
        return struct.pack(HEADER, MAGIC, 0, 0, 0)
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    coded, counts = (np.cumsum(counts > 0) - 1)[ids], counts[symbols]
    bits = max(14, len(symbols).bit_length() + 2)
    frequencies = _frequencies(counts, bits)
    begins = np.cumsum(frequencies) - frequencies
    blocks = -(-len(ids) // BLOCK_IDS)
    padded = np.full(blocks * BLOCK_IDS, counts.argmax())
    padded[:len(ids)] = coded
    steps = padded.reshape(blocks, -1, LANES).transpose(1, 0, 2)
    state = np.full((blocks, LANES), LOW)
    out, given = np.zeros(steps.shape, np.uint32), np.zeros(steps.shape, bool)
    shift = np.uint64(bits)
    for t in range(len(steps) - 1, -1, -1):
        f = frequencies[steps[t]]
        full = state >= ((LOW >> shift) << HALF) * f
        out[t], given[t] = state.astype(np.uint32), full
        state = np.where(full, state >> HALF, state)
        high, low = np.divmod(state, f)
        state = (high << shift) + low + begins[steps[t]]
    given = given.transpose(1, 0, 2)
    stream = out.transpose(1, 0, 2)[given]
    begin = np.r_[0, np.cumsum(given.sum(axis=(1, 2)))[:-1]].astype("<u8")
    sums = np.array([zlib.crc32(ids[i:i + BLOCK_IDS].astype("<u4")) for i in range(0, len(ids), BLOCK_IDS)], "<u4")
    return b"".join((struct.pack(HEADER, MAGIC, len(ids), len(symbols), bits), symbols.astype("<u4").tobytes(), frequencies.astype("<u4").tobytes(),
                     begin.tobytes(), sums.tobytes(), state.astype("<u8").tobytes(), stream.astype("<u4").tobytes()))


def decode_section(data: bytes, first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """Ids of a section, or of a range of its blocks; raises ``ValueError`` if a checksum differs."""
    magic, total, kinds, bits = struct.unpack_from(HEADER, data)
    if magic != MAGIC:
        raise ValueError("not a section of token ids")
    if not total:
        return np.zeros(0, np.uint32)
    blocks, at, parts = -(-total // BLOCK_IDS), struct.calcsize(HEADER), []
    for kind, count in (("<u4", kinds), ("<u4", kinds), ("<u8", blocks), ("<u4", blocks), ("<u8", blocks * LANES)):
        parts.append(np.frombuffer(data, kind, count, at))
        at += parts[-1].nbytes
    symbols, frequencies, begin, sums, states = parts
    stream = np.r_[np.frombuffer(data, "<u4", offset=at), np.uint32(0)].astype(np.uint64)
    chosen = slice(first_block, blocks if last_block is None else min(last_block, blocks))
    state, place = states.astype(np.uint64).reshape(blocks, LANES)[chosen], begin.astype(np.int64)[chosen]
    symbol, frequency, within = _slots(frequencies.astype(np.uint64))
    mask, shift = np.uint64((1 << bits) - 1), np.uint64(bits)
    found = np.zeros((BLOCK_IDS // LANES, *state.shape), np.int64)
    for t in range(len(found)):
        slot = state & mask
        found[t] = symbol[slot]
        state = frequency[slot] * (state >> shift) + within[slot]
        short = state < LOW
        read = np.cumsum(short, axis=1)
        state = np.where(short, state << HALF | stream[np.minimum(place[:, None] + read - 1, len(stream) - 1)], state)
        place = place + read[:, -1]
    ids = symbols[found.transpose(1, 0, 2).reshape(-1)][:total - chosen.start * BLOCK_IDS]
    for i, expected in enumerate(sums[chosen]):
        if zlib.crc32(ids[i * BLOCK_IDS:(i + 1) * BLOCK_IDS].astype("<u4")) != expected:
            raise ValueError(f"block {chosen.start + i} is damaged")
    return ids


def _byte_letters() -> dict[int, str]:
    """The character that byte-level tokenizers write for each byte: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in set(printable))
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class _TokenMemo(dict):
    """Ids of words (as bytes of 32-bit numbers), asked of the tokenizer when first met.

    Latin words are cut into letters, digits and signs here, as a byte-level
    tokenizer would, and only its merges are asked for; this halves the time.
    Words with other characters go through the whole tokenizer, and so do whole
    texts if the tokenizer may look across white space.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, settings = Tokenizer.from_str(tokenizer_json), json.loads(tokenizer_json)
        before, added = settings.get("pre_tokenizer") or {}, [t["content"] for t in settings.get("added_tokens", ())]
        self.apart = (settings.get("normalizer") is None and before.get("type") == "ByteLevel" and not before.get("add_prefix_space")
                      and before.get("use_regex", True) and not any(re.search(f"[{SPACE}]", t) for t in added))
        self.letters, self.merges = _byte_letters(), self.tokenizer.model.tokenize
        self.special = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        self.split = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+").findall

    def __missing__(self, word: str) -> bytes:
        if self.apart and (word[1:].isalpha() and word[0] == " " or not self.special.search(word)) and max(word) < LATIN_END:
            parts = [word] if word[1:].isalpha() and word[0] == " " else PARTS.findall(word)
            ids = [t.id for part in parts for t in self.merges(
                part.replace(" ", self.letters[32]) if part.isascii() and part.isprintable() else "".join(map(self.letters.__getitem__, part.encode())))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = found = array("I", ids).tobytes()
        return found

    def ids(self, texts: list[str]) -> list[bytes]:
        """Ids of each text; what is remembered is forgotten at ``REMEMBERED`` words, so memory stays bounded."""
        if len(self) > REMEMBERED:
            self.clear()
        if not self.apart:
            return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return [b"".join(map(self.__getitem__, self.split(t))) for t in texts]


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode all texts in order of ``doc_id`` and write their ids to files under ``path``.

    ``tokenizer_json`` is the content of a tokenizer file.  ``end_id`` follows
    every text; null and empty texts consist of it alone.  Each row of the
    written table is a section: ``part`` and ``section`` give its place,
    ``doc_ids`` and ``lengths`` its documents, ``data`` the coded ids.  A
    document lies in one section.  Rows that repeat a ``doc_id`` follow each
    other in order of their text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches):
        from pyspark import TaskContext

        memo, part, number = _TokenMemo(shared.value), TaskContext.get().partitionId(), 0
        held_ids, held = [], []

        def section():
            lengths = [len(h) // 4 for h in held]
            data = encode_section(np.frombuffer(b"".join(held), "<u4"))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int64()), pa.array([number], pa.int64()), pa.array([held_ids], pa.list_(pa.int64())),
                 pa.array([lengths], pa.list_(pa.int64())), pa.array([data], pa.binary())], ["part", "section", "doc_ids", "lengths", "data"])

        size = 0
        for ids, texts in text_slices(batches):
            coded = [c + end for c in memo.ids(texts)]
            held_ids, held, size = held_ids + ids, held + coded, size + sum(map(len, coded)) // 4
            if size >= SECTION_IDS:
                yield section()
                held_ids, held, size, number = [], [], 0, number + 1
        if held:
            yield section()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, "part long, section long, doc_ids array<long>, lengths array<long>, data binary").write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents in files of token ids: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of the document's decoded ids as little-endian 32-bit numbers.
    """
    sections = spark.read.parquet(path)
    sizes = sections.select("part", "section", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    before = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(before("part")), F.lit(0)).alias("part_start"))
    starts = sizes.join(parts, "part").select(
        "part", "section", (F.col("part_start") + F.coalesce(F.sum("n").over(before("part", "section")), F.lit(0))).alias("start"))

    def decode(batches):
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, ends = decode_section(row["data"]).astype("<u4"), np.cumsum(row["lengths"])
                begins = ends - np.array(row["lengths"])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begins, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(begins + row["start"], pa.int64()),
                     pa.array(row["lengths"], pa.int64()), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return sections.join(starts, ["part", "section"]).select("doc_ids", "lengths", "data", "start").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids_crc32 long")
