"""Token counts of whole texts, for tokenizers of the tokenizers and sentencepiece libraries.

Texts are encoded in batches of about equal bytes, and only lengths leave the library's
call. Every text is first cut at boundaries that no token crosses. So a very long text is
no larger than its parts, and a part that occurs again is not encoded again.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.word_parts import PartNumbers, byte_slices, split_texts
from tabforge.session import ship_package

TEXT_BYTES = 8 << 20  # texts cut at once
PART_BYTES = 1 << 19  # new parts encoded at once


def part_lengths(kind: str, definition: bytes) -> Callable[[list[str]], list[int]]:
    """The function that tells how many tokens each string has, without added tokens."""
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=definition)
        return lambda parts: [len(ids) for ids in model.encode(parts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
    from tokenizers import Tokenizer

    model = Tokenizer.from_buffer(definition)
    model.no_truncation()
    model.no_padding()
    return lambda parts: [len(found) for found in
                          model.encode_batch_fast(parts, add_special_tokens=False)]


class TokenCounter:
    """Counts tokens and remembers the count of every part it has seen."""

    def __init__(self, kind: str, definition: bytes):
        # A sentencepiece model puts a space before what it is given, others keep texts as is.
        self.keep_space = kind != ".model"
        self.lengths_of = part_lengths(kind, definition)
        self.seen, self.lengths = PartNumbers(), np.empty(0, dtype=np.int64)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text; none may be null."""
        if self.seen.full():
            self.seen.forget()
            self.lengths = self.lengths[:0]
        split = split_texts(texts, self.keep_space)
        numbers, new = self.seen.number(split.flatten())
        found = [self.lengths_of(new.slice(*run).to_pylist()) for run in byte_slices(new, PART_BYTES)]
        self.lengths = np.concatenate([self.lengths, *found]).astype(np.int64)
        total = np.concatenate([[0], np.cumsum(self.lengths[numbers])])
        return np.diff(total[np.cumsum(pc.list_value_length(split).to_numpy())], prepend=0)


@lru_cache(maxsize=1)
def counter(kind: str, definition: bytes) -> TokenCounter:
    """The worker's own counter, which later tasks find with the parts it has seen."""
    return TokenCounter(kind, definition)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs`` (doc_id, text).

    ``tokenizer_file`` is a ``.json`` file of the tokenizers library or a ``.model`` file of
    sentencepiece. Counts are those of the library for the whole text, however long, with
    its own default for strings of special tokens inside texts, and without begin, end or
    padding. ``n_bytes`` is the text's size in UTF-8, ``over_limit`` says whether it has more
    than ``limit`` tokens. A null text counts as empty, repeated rows give repeated rows, a
    null doc_id is kept and other columns are ignored.
    """
    ship_package(docs.sparkSession)
    kind = os.path.splitext(tokenizer_file)[1]
    with open(tokenizer_file, "rb") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = counter(kind, definition.value)
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            found = [counts.count(texts.slice(*run)) for run in byte_slices(texts, TEXT_BYTES)]
            yield pa.record_batch(
                [batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()),
                 np.concatenate([np.empty(0, np.int64), *found])],
                names=["doc_id", "n_bytes", "n_tokens"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
