"""SentencePiece encoding and decoding with an automaton over the vocabulary.

An Aho-Corasick automaton of all pieces runs over the text once. At each position its
output links name every piece that ends there, and each of them may improve the best
score of a segmentation up to that position. The best path back gives the piece ids.

A character no piece covers becomes its UTF-8 bytes. Pieces are held with plain spaces, so
the vocabulary's own space sign, when it occurs in a text, is such a character too, and
decoding returns every text exactly.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.llm.word_ids import WordIds
from tabforge.session import ship_package

SPACE_SIGN = "▁"
BYTE_PENALTY = 10.0  # below the worst piece, so bytes are used only where no piece fits
TEXTS_AT_ONCE = 256
REMEMBERED_WORDS = 150_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by text with (id, score), and the bytes that each id stands for."""

    name: str
    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    texts: list[bytes]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file that has byte pieces.

    Unigram models hold log probabilities, which are used as they are. Models built by
    merges hold minus the rank instead (whole numbers), which would favour many frequent
    short pieces; there a piece counts with the log of its Zipf probability, 1 / (rank + 2).
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.vocab_size())
    whole = [i for i in ids if not (model.is_control(i) or model.is_unknown(i)
                                    or model.is_byte(i) or model.is_unused(i))]
    scores = {i: model.get_score(i) for i in whole}
    if all(s <= 0 and s == int(s) for s in scores.values()):
        scores = {i: -math.log(2 - s) for i, s in scores.items()}
    texts = [b""] * len(ids)
    for i in whole:
        texts[i] = model.id_to_piece(i).replace(SPACE_SIGN, " ").encode()
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    for b, i in enumerate(byte_ids):
        texts[i] = bytes([b])
    return Vocabulary(sha256(model.serialized_model_proto()).hexdigest(),
                      {texts[i].decode(): (i, s) for i, s in scores.items()}, byte_ids, texts)


class Segmenter:
    """Finds the best segmentation of texts into the pieces of a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.byte_ids = vocabulary.byte_ids
        self.worst = min(s for _, s in vocabulary.pieces.values()) - BYTE_PENALTY
        self.automaton = ahocorasick.Automaton()
        for text, (piece, score) in vocabulary.pieces.items():
            self.automaton.add_word(text, (len(text), piece, score))
        self.automaton.make_automaton()
        # If no piece goes on past a word's end, words can be segmented one by one.
        self.by_word = not any(re.search("[^ ] ", text) for text in vocabulary.pieces)
        self.known = WordIds(self._learn, REMEMBERED_WORDS)

    def _learn(self, words: pa.Array) -> tuple[np.ndarray, list, list]:
        found = [self.segment(" " + word) for word in words.to_pylist()]
        ids = np.fromiter(chain.from_iterable(found), dtype=np.int32)
        return np.arange(len(words)), [ids], [list(map(len, found))]

    def segment(self, text: str) -> list[int]:
        """Ids of the segmentation with the highest sum of scores."""
        best, back, reached = [0.0], [(0, -1)], 0

        def reach(end: int) -> None:
            for i in range(len(best) - 1, end):
                best.append(best[i] + self.worst * len(text[i].encode()))
                back.append((i, -1))

        for end, (length, piece, score) in self.automaton.iter(text):
            reach(end + 1)
            total = best[end + 1 - length] + score
            if total > best[end + 1]:
                best[end + 1], back[end + 1] = total, (end + 1 - length, piece)
        reach(len(text))
        ids: list[int] = []
        reached = len(text)
        while reached:
            start, piece = back[reached]
            ids.extend([piece] if piece >= 0 else
                       [self.byte_ids[b] for b in reversed(text[start:reached].encode())])
            reached = start
        return ids[::-1]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text, with one space before it, as the model expects; none for ''."""
        # Pieces may hold several spaces, so only single spaces part words for certain.
        whole = pc.match_substring(texts, "  ") if self.by_word else pa.array([True] * len(texts))
        whole = pc.or_(pc.or_(whole, pc.starts_with(texts, " ")), pc.equal(texts, ""))
        simple = pc.if_else(whole, "", texts)
        ids, ends = self.known.encode(pc.split_pattern(simple, " "))
        parts = np.split(ids, ends[:-1])
        for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            text = texts[i].as_py()
            parts[i] = np.array(self.segment(" " + text) if text else [], dtype=np.int32)
        cuts = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
        return pa.ListArray.from_arrays(cuts, np.concatenate(parts).astype(np.int32))


_SEGMENTERS: dict[str, Segmenter] = {}


def segmenter(vocabulary: Vocabulary) -> Segmenter:
    """The worker's own segmenter, which later tasks find with the words it has seen."""
    if vocabulary.name not in _SEGMENTERS:
        _SEGMENTERS.clear()
        _SEGMENTERS[vocabulary.name] = Segmenter(vocabulary)
    return _SEGMENTERS[vocabulary.name]


def restore(ids: list[int], vocabulary: Vocabulary) -> str:
    """The text that these ids were made from."""
    return b"".join(map(vocabulary.texts.__getitem__, ids))[1:].decode()


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Piece ids of every whole text: doc_id, n_pieces, piece_ids and ``restored``, whether
    decoding the ids gives the text back.

    An empty text has no pieces; a null text has null for all three. Repeated rows give
    repeated rows, and other columns are ignored.
    """
    ship_package(docs.sparkSession)
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model_file))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(start, TEXTS_AT_ONCE)
                texts = rows.column("text")
                ids = segmenter(vocabulary.value).encode(pc.fill_null(texts, ""))
                same = [restore(row.values.to_numpy().tolist(), vocabulary.value) == text.as_py()
                        if text.is_valid else None for text, row in zip(texts, ids)]
                none = pa.scalar(None, ids.type)
                yield pa.record_batch([rows.column("doc_id"),
                                       pc.if_else(texts.is_valid(), ids, none), pa.array(same, pa.bool_())],
                                      names=["doc_id", "piece_ids", "restored"])

    return (docs.select("doc_id", "text")
            .mapInArrow(encoded, "doc_id long, piece_ids array<int>, restored boolean")
            .select("doc_id", F.when(F.col("piece_ids").isNotNull(), F.size("piece_ids"))
                    .alias("n_pieces"), "piece_ids", "restored"))


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The texts that ``encode_documents`` made the ids from, null for null."""
    @F.pandas_udf("string")
    def texts(rows: pd.Series) -> pd.Series:
        return rows.map(lambda row: restore(row.tolist(), vocabulary), na_action="ignore")

    return texts(ids)
