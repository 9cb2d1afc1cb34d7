"""Delete lines that recur across documents, such as menus, licences and notices.

Texts are cut into lines, whose keys (trimmed, A-Z in lower case) are hashed.
Different documents are counted per hash; lines over the threshold go, except
in one document, and each text is put together again from the places left.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

from barforge.llm.shared import join_totals
from barforge.session import materialize

SPACES = " \t\n\x0b\f\r"

# DuckDB statement of the result over a table ``documents``: digests of the texts left by ``drop_repeated_lines``.
REMAINING_TEXTS_SQL = r"""
with lines as (
    select doc_id, u.i as place, u.line,
           translate(trim(u.line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as line_key
    from (select doc_id, string_split(coalesce(text, ''), chr(10)) as cut from documents),
         lateral (select unnest(cut) as line, unnest(range(len(cut))) as i) u),
repeated as (
    select line_key, max(doc_id) as last_id from lines where length(line_key) >= 20
    group by line_key having count(distinct doc_id) >= 3),
marked as (
    select l.*, r.last_id is not null and l.doc_id <> r.last_id as dropped from lines l left join repeated r using (line_key))
select doc_id, count(*) as n_lines, count(*) filter (where dropped) as n_dropped,
       sha256(coalesce(string_agg(line, chr(10) order by place) filter (where not dropped), '')) as kept_sha256
from marked group by doc_id
"""


def _line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case; other letters keep their case."""
    trimmed = F.btrim(line, F.lit(SPACES))
    plain = F.octet_length(trimmed) == F.length(trimmed)
    return F.when(plain, F.lower(trimmed)).otherwise(F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` without lines that ``min_docs`` or more documents share, with ``n_lines`` and ``n_dropped`` (lines before, and gone).

    Lines count as equal when their keys are; keys under ``min_chars``
    characters never go.  A repeated line stays in the document of largest
    ``doc_id``, as often as it stands there.  Rows with one ``doc_id`` are one
    document, and so are all rows without one, which comes before any other.
    A null or empty text is one empty line.  All columns stay; those named
    like the new ones give way.
    """
    whole = docs.select(F.struct("*").alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "row", "doc_id", F.xxhash64("text").alias("text_hash"), F.split("text", "\n").alias("lines"))
    cut = whole.select("doc_id", "text_hash", F.posexplode("lines").alias("place", "line")).withColumn("line", _line_key(F.col("line")))
    keys = materialize(cut.where(F.length("line") >= min_chars).select("doc_id", "text_hash", "place", F.md5("line").alias("line")))
    repeated = materialize(keys.groupBy("line").agg(
        F.count_distinct(F.struct("doc_id")).alias("n_docs"), F.max("doc_id").alias("last_id"), F.count(F.lit(1)).alias("n")).where(F.col("n_docs") >= min_docs))
    gone = join_totals(keys, repeated, ["line"], "n").where(~F.col("doc_id").eqNullSafe(F.col("last_id"))).groupBy(
        F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).agg(F.collect_set("place").alias("gone"))
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("gone", F.array().cast("array<int>")))
    kept = F.array_join(F.transform(places, lambda i: F.get("lines", i)), "\n")
    own = {"text": kept.alias("text")}
    return whole.join(gone, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left").select(
        *[own.get(c, F.col("row").getField(c).alias(c)) for c in docs.columns if c not in ("n_lines", "n_dropped")],
        F.size("lines").cast("long").alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"))
