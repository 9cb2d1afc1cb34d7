"""SentencePiece encoding and decoding in numpy batches.

Different words of one length advance together.  Every substring has a hash
from prefix sums, which is looked up among the sorted hashes of the pieces.
Unigram models take the best path by Viterbi with stored backpointers; BPE
models, whose ids depend on the order of merges and not on a sum of scores,
merge the best neighbours of all words at once.  Very long words, as in text
without spaces, are merged one by one with a heap instead, which takes little
more than their length in steps.
"""

from __future__ import annotations

import heapq
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barforge.llm.memo import WordMemo, text_slices

SPACE = "▁"
UNIGRAM, BPE = 1, 2
FACTOR = np.uint64(0x9E3779B97F4A7C15)
NEVER = np.float32(-np.inf)
UNKNOWN_PENALTY = 10.0
BATCH_WORDS = 1 << 15
LONG_WORD = 256


def _fields(data: bytes):
    """Number and value of each field of a protocol buffer message."""
    def varint(at):
        value = shift = 0
        while True:
            value |= (data[at] & 127) << shift
            at, shift = at + 1, shift + 7
            if data[at - 1] < 128:
                return value, at

    at = 0
    while at < len(data):
        key, at = varint(at)
        if key & 7 == 0:
            value, at = varint(at)
        else:
            size, at = (8, at) if key & 7 == 1 else (4, at) if key & 7 == 5 else varint(at)
            value, at = data[at:at + size], at + size
        yield key >> 3, value


class PieceModel:
    """A SentencePiece model with byte fallback, from the content of its file."""

    def __init__(self, data: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = sp = SentencePieceProcessor(model_proto=data)
        trainer = next((v for n, v in _fields(data) if n == 2), b"")
        self.kind = next((v for n, v in _fields(trainer) if n == 3), UNIGRAM)
        ids = range(len(sp))
        self.byte_ids = {int(sp.id_to_piece(i)[3:-1], 16): i for i in ids if sp.is_byte(i)}
        if len(self.byte_ids) < 256 or self.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models with byte fallback are supported")
        normal = [i for i in ids if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        texts = [sp.id_to_piece(i) for i in normal]
        if any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", t) for t in texts):
            raise ValueError("pieces that reach over a space or line feed are not supported")
        self.longest = max(map(len, texts))
        keys = np.array([self._hash(t) for t in texts], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(normal)[order]
        self.scores = np.array([sp.get_score(i) for i in normal], np.float32)[order]
        self.score_of = dict(zip(self.keys.tolist(), self.scores.tolist()))
        self.unknown = np.float32(self.scores.min() - UNKNOWN_PENALTY)
        self.bytes = [b"" if sp.is_control(i) else bytes([int(sp.id_to_piece(i)[3:-1], 16)]) if sp.is_byte(i)
                      else sp.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        self.prefixed = sp.normalize("a").startswith(SPACE)

    @staticmethod
    def _hash(text: str) -> int:
        h = 0
        for c in text:
            h = (h * int(FACTOR) + ord(c) + 1) & (1 << 64) - 1
        return h

    def _probe(self, hashes: np.ndarray) -> np.ndarray:
        """Row in the sorted piece table of each hash, -1 for none."""
        at = np.searchsorted(self.keys, hashes)
        at[at == len(self.keys)] = 0
        return np.where(self.keys[at] == hashes, at, -1)

    def _prefixes(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every beginning of every word, and the powers to take a beginning's hash out of a longer one's."""
        def powers(factor) -> np.ndarray:
            return np.cumprod(np.r_[np.uint64(1), np.full(codes.shape[1], factor, np.uint64)], dtype=np.uint64)

        up, down = powers(FACTOR), powers(np.uint64(pow(int(FACTOR), -1, 1 << 64)))
        sums = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
        np.cumsum((codes + np.uint64(1)) * down[1:], axis=1, dtype=np.uint64, out=sums[:, 1:])
        return sums * up, up

    def _best_paths(self, codes: np.ndarray) -> np.ndarray:
        """Viterbi: borders between the pieces of the highest sum of scores; of equal ones, the longest last piece."""
        (sums, powers), (count, length) = self._prefixes(codes), codes.shape
        best = np.zeros((count, length + 1))
        back = np.zeros((count, length + 1), np.int32)
        for j in range(1, length + 1):
            sizes = np.arange(min(j, self.longest), 0, -1)
            at = self._probe(sums[:, j, None] - sums[:, j - sizes] * powers[sizes])
            scores = np.where(at >= 0, self.scores[at], NEVER).astype(np.float64)
            scores[:, -1] = np.where(at[:, -1] >= 0, scores[:, -1], self.unknown)
            scores += best[:, j - sizes]
            choice = scores.argmax(axis=1)
            best[:, j], back[:, j] = scores[np.arange(count), choice], j - sizes[choice]
        borders = np.zeros((count, length + 1), bool)
        at, rows = np.full(count, length), np.arange(count)
        while at.any():
            borders[rows, at] = True
            at = back[rows, at]
        borders[:, 0] = True
        return borders

    def _merge(self, codes: np.ndarray) -> np.ndarray:
        """BPE: borders left when no two neighbours form a piece; the best pair goes first, then the leftmost."""
        (sums, powers), (count, length) = self._prefixes(codes), codes.shape
        borders = np.zeros((count, length + 1), bool)
        rows = np.arange(count)
        ends = np.tile(np.arange(length + 1), (count, 1))

        def score(r: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
            at = self._probe(sums[r, b] - sums[r, a] * powers[b - a])
            return np.where(at >= 0, self.scores[at], NEVER)

        pairs = score(rows[:, None], ends[:, :-2], ends[:, 2:])
        while len(rows):
            if pairs.shape[1] == 0:
                borders[rows[:, None], ends] = True
                break
            k = pairs.argmax(axis=1)
            going = pairs[np.arange(len(rows)), k] > NEVER
            borders[rows[~going, None], ends[~going]] = True
            rows, ends, pairs, k = rows[going], ends[going], pairs[going], k[going]
            if not len(rows):
                break
            own, width = np.arange(len(rows)), ends.shape[1]
            ends = ends[np.arange(width) != k[:, None] + 1].reshape(len(rows), width - 1)
            pairs = pairs[np.arange(width - 2) != k[:, None]].reshape(len(rows), width - 3)
            for side in (k - 1, k):
                r = own[(side >= 0) & (side < width - 3)]
                s = side[r]
                pairs[r, s] = score(rows[r], ends[r, s], ends[r, s + 2])
        return borders

    def _merge_long(self, codes: np.ndarray) -> np.ndarray:
        """BPE of a single word, as ``_merge``: the best pair comes from a heap, pieces are linked by where they end and begin."""
        (sums, powers), length = self._prefixes(codes[None, :]), len(codes)
        first = self._probe(sums[0, 2:] - sums[0, :-2] * powers[2])
        heap = [(-s, i, i + 1, i + 2) for i, s in zip(np.flatnonzero(first >= 0).tolist(), self.scores[first[first >= 0]].tolist())]
        heapq.heapify(heap)
        sums, powers = sums[0].tolist(), powers[:self.longest + 1].tolist()
        end, begin = list(range(1, length + 2)), list(range(-1, length))
        while heap:
            _, a, middle, b = heapq.heappop(heap)
            if end[a] != middle or end[middle] != b:
                continue
            end[a], end[middle], begin[b] = b, -1, a
            for x, y, z in ((begin[a], a, b), (a, b, end[b])):
                if x >= 0 and z <= length and z - x <= self.longest:
                    score = self.score_of.get((sums[z] - sums[x] * powers[z - x]) & (1 << 64) - 1)
                    if score is not None:
                        heapq.heappush(heap, (-score, x, y, z))
        return np.array(end) >= 0

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word (normalised, see ``split``) as bytes of 32-bit numbers."""
        out: list[bytes] = [b""] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        cuts = np.flatnonzero(np.diff(lengths[order])) + 1
        for same in np.split(order, cuts):
            step = max(1, BATCH_WORDS // max(1, int(lengths[same[0]]) // 16)) if len(same) else 1
            for first in range(0, len(same), step):
                some = same[first:first + step]
                self._encode_equal([words[i] for i in some], some, out)
        return out

    def _encode_equal(self, words: list[str], places: np.ndarray, out: list[bytes]) -> None:
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), -1).astype(np.uint64)
        if self.kind == BPE:
            borders = self._merge(codes) if codes.shape[1] <= LONG_WORD else np.stack([self._merge_long(c) for c in codes])
        else:
            borders = self._best_paths(codes)
        sums, powers = self._prefixes(codes)
        row, end = np.nonzero(borders)
        inner = np.flatnonzero(end > 0)
        row, begin, end = row[inner], end[inner - 1], end[inner]
        at = self._probe(sums[row, end] - sums[row, begin] * powers[end - begin])
        ids = self.ids[at].astype("<u4")
        firsts = np.searchsorted(row, np.arange(len(words) + 1))
        known = np.logical_and.reduceat(at >= 0, firsts[:-1])
        data = ids.tobytes()
        for i, place in enumerate(places):
            a, b = firsts[i], firsts[i + 1]
            out[place] = data[4 * a:4 * b] if known[i] else b"".join(
                data[4 * j:4 * j + 4] if at[j] >= 0 else np.array([self.byte_ids[x] for x in words[i][begin[j]:end[j]].encode()], "<u4").tobytes()
                for j in range(a, b))

    def split(self, text: str) -> list[str]:
        """Parts of a text that no piece reaches over, after the model's own normalisation."""
        return re.findall(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+", self.processor.normalize(text))

    def decode(self, ids: np.ndarray) -> str:
        """Text of ids; the space that encoding put in front goes again."""
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if self.prefixed and text.startswith(" ") else text


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and ``ids`` of every text; null and empty texts have no ids.

    ``model`` is the content of a SentencePiece model file.  Repeated rows are
    returned as often as they came.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches):
        pieces = PieceModel(shared.value)
        memo = WordMemo(pieces.split, pieces.encode_words)
        for doc_ids, texts in text_slices(batches):
            coded = memo.ids(texts)
            offsets = np.cumsum([0] + [len(c) // 4 for c in coded]).astype(np.int32)
            ids = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(coded), "<i4"))
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), ids], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, ids`` with the ``text`` they stand for; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches):
        pieces = PieceModel(shared.value)
        for batch in batches:
            texts = [pieces.decode(x.values.to_numpy()) if x.is_valid else "" for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
