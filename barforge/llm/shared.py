"""Helpers of several text operators: joins with hot keys, and digests of long ordered texts."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

HOT_KEYS = 10_000


def join_totals(rows: DataFrame, totals: DataFrame, keys: Sequence[str], count: str) -> DataFrame:
    """Inner join of ``rows`` with one row of ``totals`` per key, however many rows a key has.

    ``count`` says how many rows stand behind each key.  Keys with more than a
    ``HOT_KEYS``-th of all of them number fewer than ``HOT_KEYS``, so they are
    broadcast and their rows stay where they are; all other keys are shuffled.
    Keys must not be null.
    """
    keys, total = list(keys), totals.agg(F.sum(count)).first()[0] or 0
    is_hot = F.col(count) * F.lit(HOT_KEYS) > F.lit(total)
    hot = totals.where(is_hot)
    rest = rows.join(F.broadcast(hot.select(*keys)), keys, "left_anti")
    return rows.join(F.broadcast(hot), keys).unionByName(rest.join(totals.where(~is_hot), keys))


def digest_in_order(rows: DataFrame, key: Sequence[str], place: str, text: str, separator: str, run: int) -> DataFrame:
    """Per ``key``, the SHA-256 (``sha256``, lowercase hex) of its texts, joined in order of ``place``.

    ``key`` names columns of longs and ``place`` a long that is different for every row of
    a key.  Texts are joined in parallel in ranges of ``run`` places; only the
    joined ranges pass through the digest one after another, as SHA-256
    demands, and no more than an Arrow batch of them is in memory.
    """
    key = list(key)
    schema = ", ".join([*(f"{k} long" for k in key), "sha256 string"])
    part = F.struct(F.col(place).alias("place"), F.col(text).alias("text"))
    runs = rows.groupBy(*key, F.floor(F.col(place) / run).alias("run")).agg(F.sort_array(F.collect_list(part)).alias("parts")).select(
        *key, "run", F.array_join("parts.text", separator).alias("text"))

    def digest(batches):
        current, done = None, None

        def rows_of(found):
            columns = list(zip(*found))
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*key, "sha256"])

        for batch in batches:
            found = []
            *keys, texts = (batch.column(n).to_pylist() for n in (*key, "text"))
            for own, joined in zip(zip(*keys), texts):
                if own != current:
                    if current is not None:
                        found.append((*current, done.hexdigest()))
                    current, done = own, hashlib.sha256(joined.encode())
                else:
                    done.update((separator + joined).encode())
            if found:
                yield rows_of(found)
        if current is not None:
            yield rows_of([(*current, done.hexdigest())])

    return runs.repartition(*key).sortWithinPartitions(*key, "run").mapInArrow(digest, schema)
