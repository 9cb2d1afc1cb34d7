"""Whole jobs over a folder of tables; each takes ``(spark, data_dir)`` and returns one table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from barforge.llm import code_search, exact_dedup, language, mixing, ngram_filter, page_text, pieces, repeated_lines, simhash, token_files
from barforge.session import checkpoint_dir
from barforge.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_TEXT = 2


def _fold(doc_id: str, folds: int) -> Column:
    """A fixed share of documents by the checksum of their id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer's file in ``folder`` (default: environment variable ``TOKENIZER_DIR``), read on the driver."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, learned from nine tenths of them."""
    scores = ngram_filter.score_texts(read_table(spark, data_dir, "documents"), _fold("doc_id", 10) != 0)
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return code_search.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, with the characters that they decode to and whether these are the text."""
    docs, model = read_table(spark, data_dir, "documents"), tokenizer_file(PIECE_MODEL)
    decoded = pieces.decode_ids(pieces.encode_texts(docs, model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), F.length("text").cast("long").alias("decoded_chars"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"), "ids")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for each document's text."""
    return exact_dedup.mark_copies(read_table(spark, data_dir, "documents"))


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold("doc_id", 3) == 1
    found = language.identify_languages(docs, language.fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def write_and_read_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids in the shared folder and report what the files hold."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/token_files/{uuid.uuid4().hex}"
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file(BYTE_TOKENIZER).decode(), END_OF_TEXT)
    return token_files.read_token_files(spark, path)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a weighted mix of sources takes."""
    return mixing.mix_shares(read_table(spark, data_dir, "documents"))


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    return page_text.extract_pages(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def drop_repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document before and after deleting those that documents share, with a digest of the text left."""
    left = repeated_lines.drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
