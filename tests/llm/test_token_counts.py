"""Token counts against the tokenizer libraries' own results on whole texts."""

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tabforge.llm.token_counts import TokenCounter, count_tokens
from tabforge.llm.word_parts import byte_slices, split_texts

FILES = {name: os.path.join(os.environ["TOKENIZER_DIR"], name)
         for name in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model")}
# Made-up bits of text that tokenizers may treat in a special way.
BITS = ["the", "Don't", "'s", "größer", "é", "日本語", "42", "3.14", "\U0001f600", "▁", "<|endoftext|>",
        "</s>", "<0x41>", "\x1f", "\x1e1", "\x00", " ", "  ", "\n", "\t", " ", "　", "İ", "Σ",
        ".", "...", "(a)", "-", "_", "internationalization", "\r\n", "́", "ſ", "ﬁ"]


def odd_texts(seed, n=1500):
    rng = random.Random(seed)
    return ["".join(rng.choice(BITS) + rng.choice(["", " ", " ", " "]) for _ in range(rng.randint(0, 25)))
            for _ in range(n)]


def library_count(path):
    if path.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text))
    model = Tokenizer.from_file(path)
    return lambda text: len(model.encode(text, add_special_tokens=False))


@pytest.mark.parametrize("name", FILES)
def test_counts_equal_the_library(name):
    texts, count = odd_texts(1), library_count(FILES[name])
    with open(FILES[name], "rb") as file:
        counter = TokenCounter(os.path.splitext(name)[1], file.read())
    counter.seen.most_bytes = 2000  # so that it forgets what it has seen between batches
    got = [n for i in range(0, len(texts), 100) for n in counter.count(pa.array(texts[i:i + 100]))]
    wrong = [(t, a, b) for t, a, b in zip(texts, got, map(count, texts)) if a != b]
    assert not wrong


def test_split_keeps_every_character():
    texts = odd_texts(2)
    assert ["".join(t) for t in split_texts(pa.array(texts), True).to_pylist()] == texts


def test_slices_are_balanced_by_bytes():
    texts = pa.array(["a" * n for n in (5, 5, 100, 1, 1, 9)] + [None])
    assert list(byte_slices(texts, 10)) == [(0, 2), (2, 1), (3, 2), (5, 2)]


def test_odd_rows(spark):
    long = "word and 12 " * 40_000
    rows = [(1, "two words"), (2, None), (3, ""), (None, "x"), (1, "two words"), (4, long)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {c: F.lit("own") for c in ("n_tokens", "n_bytes", "over_limit")})
    count = library_count(FILES["word_bpe_49k.json"])
    want = [(i, len(t or ""), count(t or ""), count(t or "") > 2048) for i, t in rows]
    got = [tuple(r) for r in count_tokens(docs, FILES["word_bpe_49k.json"]).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert count_tokens(docs.limit(0), FILES["word_bpe_49k.json"]).count() == 0
