"""Encode texts word by word, each different word once per task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa

SLICE_CHARS = 1 << 20
SLICE_ROWS = 512
REMEMBERED = 1 << 19


class WordMemo:
    """Joins the ids of a text's words (as bytes of 32-bit numbers).

    ``split`` cuts a text into words that are encoded independently of each
    other; ``encode`` gives the ids of new words.  What is remembered is
    forgotten when it reaches ``REMEMBERED`` words, so memory stays bounded.
    """

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], list[bytes]]):
        self.split, self.encode, self.known = split, encode, {}

    def ids(self, texts: list[str]) -> list[bytes]:
        words = [self.split(t) for t in texts]
        new = list(set().union(*words).difference(self.known))
        if new:
            if len(self.known) + len(new) > REMEMBERED:
                self.known = {}
                new = list(set().union(*words))
            self.known.update(zip(new, self.encode(new)))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


def text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts (null as empty) of two-column batches, at most ``SLICE_ROWS`` rows or about a million characters at a time."""
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            part = batch.slice(start, SLICE_ROWS)
            ids, texts = part.column(0).to_pylist(), [t or "" for t in part.column(1).to_pylist()]
            first = size = 0
            for i, t in enumerate(texts):
                if size and size + len(t) > SLICE_CHARS:
                    yield ids[first:i], texts[first:i]
                    first, size = i, 0
                size += len(t) + 1
            yield ids[first:], texts[first:]
