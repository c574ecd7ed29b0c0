"""Corpus jobs over a folder of tables, each applying one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.line_templates import drop_recurring_lines
from tabforge.llm.mixing import mixed_sizes
from tabforge.llm.pieces import encode_documents
from tabforge.llm.quality import quality_decisions
from tabforge.llm.simhash import near_duplicate_groups
from tabforge.llm.token_alignment import align_documents
from tabforge.llm.token_counts import count_tokens
from tabforge.llm.token_files import read_token_files, write_token_files
from tabforge.llm.top_k import top_matches
from tabforge.llm.vector_dedup import near_duplicate_vectors
from tabforge.llm.warc import read_index, write_archives
from tabforge.session import fresh_folder, read_table


def tokenizer_path(name: str) -> str:
    """A tokenizer's file in the folder that the environment names in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, given its text and its site's record, and the decision."""
    return quality_decisions(read_table(spark, folder, "documents"),
                             read_table(spark, folder, "labels"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return encode_documents(read_table(spark, folder, "documents"),
                            tokenizer_path("piece_bpe_32k.model"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then list the captures from the archives' merged index."""
    archives = fresh_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archives)
    return read_index(spark, archives)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much the mix of all sources takes of every document."""
    return mixed_sizes(read_table(spark, folder, "documents"))


def most_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return top_matches(read_table(spark, folder, "embeddings"), "vec_id % 100 = 0")


def vector_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's near-duplicate links and group within its label."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def document_fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint (16 hex digits) and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to compressed files and list what the files hold."""
    files = fresh_folder(spark, "tokens")
    write_token_files(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"),
                      files)
    return read_token_files(spark, files)


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without the lines that recur across them."""
    return drop_recurring_lines(read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, and whether that is over the limit."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens meet in every document."""
    return align_documents(read_table(spark, folder, "documents"),
                           tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
