"""Turn raw documents into token ids for training.

``STAGES`` names the steps in order.  Each takes ``(spark, docs, sf_dir)`` and
returns a DataFrame, which ``run`` writes to the shared checkpoint folder and
reads again as the next step's documents.  All but the last keep the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from barforge.llm import exact_dedup, jobs, language, mixing, pieces, simhash
from barforge.session import materialize
from barforge.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language is found; ``lang`` becomes the language found in the others.

    The model learns from the labelled documents themselves.  Where none has a label and text, all documents with
    letters stay as they are.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("text", "lang")]).alias("others")
    found = language.identify_languages(docs.select("text", others), model, keep=True)
    own = {"text": F.col("text"), "lang": F.col("lang_pred").alias("lang")}
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select(
        *[own.get(c, F.col("others").getField(c).alias(c)) for c in docs.columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest id of every different text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw blocks of the sources to their target weights; every row is a document's part of one block."""
    mixed = mixing.mixed_texts(docs, mixing.Mix(block_words=1024))
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text: ``doc_id`` and its ``ids``."""
    return pieces.encode_texts(docs, jobs.tokenizer_file(jobs.PIECE_MODEL))


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the last one's table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
