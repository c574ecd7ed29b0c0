"""From raw documents to encoded training text, stage by stage.

``STAGES`` holds the stages in order. A stage takes the session, the documents that the
one before it kept and the folder of tables; ``run`` writes each result and reads it again,
so that a stage never repeats the work of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.line_templates import replace_text, with_own_lines
from tabforge.llm.mixing import mix_documents
from tabforge.llm.pieces import encode_documents
from tabforge.llm.quality import drop_low_quality
from tabforge.llm.queries import tokenizer_path
from tabforge.llm.simhash import drop_near_duplicates
from tabforge.session import fresh_folder, read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents of low quality, judged by their text and their site's record."""
    return drop_low_quality(docs, read_table(spark, folder, "labels"))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that recur across documents from their texts.

    A text without any other line is a copy of other documents. It stays whole, so that the
    next stage finds it and removes it as a document.
    """
    marked = with_own_lines(docs, "_own")
    copy = ~F.col("_own").rlike(r"\S")
    return replace_text(marked, F.when(copy, F.col("text")).otherwise(F.col("_own")), "_own")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out each source's documents to its share of the words."""
    return mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn every text into SentencePiece ids."""
    return encode_documents(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good_documents),
    ("recurring lines", remove_boilerplate),
    ("near duplicates", keep_one_of_each),
    ("source mix", mix_sources),
    ("pieces", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        folder = fresh_folder(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
