"""Language identification of whole texts, with spans for mixed-language ones.

Letters are scored by the three-character windows around them.  A word's script
narrows the languages that it may belong to; a Viterbi pass over the words of a
text, with a penalty for every change of language, then labels spans.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import StructType

from barforge.session import materialize

UNDETERMINED = "und"
# First code point of each block of scripts, in order of code points.
SCRIPTS = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"),
    (0x0B00, "Oriya"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1E00, "Latin"), (0x1F00, "Greek"),
    (0x2000, "Latin"), (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"), (0xF900, "Han"), (0xFB00, "Latin"),
    (0xFB1D, "Hebrew"), (0xFB50, "Arabic"), (0xFF00, "Latin"), (0x20000, "Han"))
EXCERPTS = 10
HASH_BITS = 12
TABLE_BITS = 17
SLICE_CHARS = 1 << 20
NEVER = np.float32(-1e6)


@dataclass
class LanguageModel:
    """Log-probabilities of character windows per language, and the scripts each language is written in."""

    languages: list[str]
    windows: np.ndarray
    scripts: np.ndarray
    letters: np.ndarray
    switch_penalty: float


def _letter_table() -> np.ndarray:
    return np.packbits(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))


def _script_numbers(codes: np.ndarray) -> np.ndarray:
    names = sorted({name for _, name in SCRIPTS})
    of_range = np.array([names.index(name) for _, name in SCRIPTS], np.int8)
    return of_range[np.searchsorted([start for start, _ in SCRIPTS], codes, "right") - 1]


def _windows(texts: list[str], letters: np.ndarray):
    """Letter positions of lower-cased texts: their windows' table rows, code points, words' first letters and texts' first letters."""
    texts = [t.lower() for t in texts]
    codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = np.unpackbits(letters)[codes].astype(bool)
    shown = np.where(is_letter, codes, 0).astype(np.uint64)
    at = np.flatnonzero(is_letter)
    key = (np.r_[np.uint64(0), shown][at] * np.uint64(0x9E3779B97F4A7C15) + shown[at] * np.uint64(0xC2B2AE3D27D4EB4F)
           + np.r_[shown, np.uint64(0)][at + 1] * np.uint64(0x165667B19E3779F9))
    rows = ((key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - TABLE_BITS)
    words = np.flatnonzero(np.r_[True, np.diff(at) > 1]) if len(at) else at
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    return rows.astype(np.int64), codes[at], words, np.searchsorted(at, begins)


def fit_languages(labelled: DataFrame, per_language: int = 500, max_chars: int = 20_000,
                  switch_penalty: float = 12.0) -> LanguageModel:
    """Learn a model from ``text, lang`` rows.

    Fitting needs little text: it uses ``per_language`` different texts of every
    language, drawn by their hash, so copies count once.  Of texts longer than
    ``max_chars`` excerpts from all over them are taken, and only where a
    language has too few shorter ones.  Texts are counted in ranges of hashes
    first, so only those near the draw are ranked in one place.  Rows without
    text or language are ignored.
    """
    step = F.length("text") / F.lit(EXCERPTS)
    excerpts = F.concat(*[F.substring("text", (step * i).cast("int") + 1, F.lit(max_chars // EXCERPTS)) for i in range(EXCERPTS)])
    usable = labelled.where("lang is not null and length(text) > 0").select(
        "lang", F.when(F.length("text") > max_chars, excerpts).otherwise(F.col("text")).alias("text"),
        (F.length("text") > max_chars).alias("long")).withColumn("hash", F.xxhash64("text"))
    different = materialize(usable.groupBy("lang", "hash").agg(F.min("long").alias("long")).withColumn("range", F.shiftright("hash", 64 - HASH_BITS)))
    earlier = Window.partitionBy("lang").orderBy("long", "range").rowsBetween(Window.unboundedPreceding, -1)
    near = different.groupBy("lang", "long", "range").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).where(F.col("before") < per_language)
    order = Window.partitionBy("lang").orderBy("long", "hash")
    drawn = different.join(F.broadcast(near.select("lang", "long", "range")), ["lang", "long", "range"]).withColumn(
        "n", F.row_number().over(order)).where(F.col("n") <= per_language).select("lang", "hash")
    sample = usable.join(F.broadcast(drawn), ["lang", "hash"]).groupBy("lang", "hash").agg(F.min("text").alias("text"))
    texts: dict[str, list[str]] = {}
    for row in sample.select("lang", "text").toLocalIterator():
        texts.setdefault(row.lang, []).append(row.text)
    letters, languages = _letter_table(), sorted(texts)
    counts = np.zeros((1 << TABLE_BITS, len(languages)), np.float32)
    scripts = np.zeros((len({n for _, n in SCRIPTS}), len(languages)), np.float64)
    for i, lang in enumerate(languages):
        rows, codes, _, _ = _windows(texts[lang], letters)
        counts[:, i] = np.bincount(rows, minlength=1 << TABLE_BITS)
        scripts[:, i] = np.bincount(_script_numbers(codes), minlength=len(scripts)) / max(1, len(codes))
    smooth = 0.1
    windows = np.log((counts + smooth) / (counts.sum(axis=0) + smooth * len(counts)))
    allowed = scripts >= 0.02
    allowed[~allowed.any(axis=1)] = True
    return LanguageModel(languages, windows.astype(np.float32), allowed, letters, switch_penalty)


def _best_paths(scores: np.ndarray, firsts: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels of all words; texts advance together, longest first."""
    order = np.argsort(-counts, kind="stable")
    firsts, counts = firsts[order], counts[order]
    labels = np.zeros(len(scores), np.int16)
    steps = int(counts[0]) if len(counts) else 0
    if not steps:
        return labels
    active = np.searchsorted(-counts, -np.arange(steps), "left")
    best, back = np.zeros((0, scores.shape[1]), np.float32), []
    best = scores[firsts[:active[0]]]
    for t in range(1, steps):
        n = active[t]
        best = best[:n]
        top = best.argmax(axis=1)
        change = best[np.arange(n), top] - penalty
        moved = best < change[:, None]
        back.append((top, moved))
        best_next = np.where(moved, change[:, None], best) + scores[firsts[:n] + t]
        ended = best_next
        if t + 1 < steps and active[t + 1] == n:
            best = ended
            continue
        last = slice(active[t + 1] if t + 1 < steps else 0, n)
        labels[firsts[last] + t] = ended[last].argmax(axis=1)
        best = ended
    short = slice(active[1] if steps > 1 else 0, active[0])
    labels[firsts[short]] = scores[firsts[short]].argmax(axis=1)
    for t in range(steps - 1, 0, -1):
        top, moved = back[t - 1]
        n = active[t]
        now = labels[firsts[:n] + t]
        labels[firsts[:n] + t - 1] = np.where(moved[np.arange(n), now], top, now)
    return labels


def label_texts(texts: list[str], model: LanguageModel) -> list[tuple[str, float, list[dict]]]:
    """Main language, share of letters in it, and spans (language and number of words) of each text."""
    rows, codes, words, text_letters = _windows(texts, model.letters)
    if not len(rows) or not model.languages:
        return [(UNDETERMINED, 0.0, []) for _ in texts]
    scores = np.add.reduceat(model.windows[rows], words, axis=0)
    scores[~model.scripts[_script_numbers(codes[words])]] = NEVER
    firsts = np.searchsorted(words, text_letters)
    labels = _best_paths(scores, firsts[:-1], np.diff(firsts), model.switch_penalty)
    sizes = np.diff(np.r_[words, len(rows)])
    out = []
    for a, b in zip(firsts[:-1], firsts[1:]):
        if a == b:
            out.append((UNDETERMINED, 0.0, []))
            continue
        own = labels[a:b]
        letters = np.bincount(own, weights=sizes[a:b], minlength=len(model.languages))
        cuts = np.r_[0, np.flatnonzero(np.diff(own)) + 1, b - a]
        spans = [{"lang": model.languages[own[s]], "words": int(e - s)} for s, e in zip(cuts[:-1], cuts[1:])]
        out.append((model.languages[int(letters.argmax())], float(letters.max() / letters.sum()), spans))
    return out


def identify_languages(docs: DataFrame, model: LanguageModel, keep: bool = False) -> DataFrame:
    """Every document with ``lang_pred``, ``score`` and ``spans``.

    ``score`` is the share of letters that lie in spans of ``lang_pred``;
    ``spans`` lists language and number of words in order.  A text that is
    null, empty or without letters is ``und`` with score 0 and no spans.  Only
    ``text`` is looked at; rows come back as often as they came, with their
    ``doc_id``, or with all their columns if ``keep`` is set (columns named
    like the new ones give way).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int64())]))
    added = StructType.fromDDL("lang_pred string, score double, spans array<struct<lang: string, words: bigint>>")
    rows = docs.select(*[c for c in docs.columns if c not in added.names]) if keep else docs.select("doc_id", "text")
    out = StructType([*(rows if keep else rows.select("doc_id")).schema, *added])

    def label(batches):
        for batch in batches:
            texts, found = [t or "" for t in batch.column("text").to_pylist()], []
            while len(found) < len(texts):
                end, chars = len(found), 0
                while end < len(texts) and (chars == 0 or chars + len(texts[end]) <= SLICE_CHARS):
                    chars += len(texts[end]) + 1
                    end += 1
                found += label_texts(texts[len(found):end], shared.value)
            langs, scores, spans = zip(*found) if found else ((), (), ())
            names = [n for n in batch.schema.names if keep or n == "doc_id"]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, names), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, kind)],
                [*names, *added.names])

    return rows.mapInArrow(label, out)
