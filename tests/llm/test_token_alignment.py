"""Token alignment against a plain version that encodes whole texts and compares all tokens."""

import os
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tabforge.llm import token_alignment
from tabforge.llm.token_alignment import align_documents
from tests.llm.test_token_counts import FILES, odd_texts

A, B = FILES["byte_bpe_50k.json"], FILES["piece_bpe_32k.model"]


def brute_force(rows):
    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(x): x for x in letters}
    byte_of |= {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in letters)}

    def piece(i):
        text = b.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if b.is_byte(i) else text.replace("▁", " ").encode()

    found, counts = [], Counter()
    for doc_id, text in rows:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        sides = ([bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a], list(map(piece, ids_b)))
        if any(b"".join(side) != b" " + (text or "").encode() for side in sides):
            ids_a, ids_b, sides = [], [], ([], [])
        spans = [[(sum(map(len, side[:i])), sum(map(len, side[:i + 1]))) for i in range(len(side))]
                 for side in sides]
        links = [(x, y) for x, (s, e) in zip(ids_a, spans[0]) for y, (t, f) in zip(ids_b, spans[1])
                 if s < f and t < e]
        counts.update(links)
        groups = []
        for cut in sorted({e for _, e in spans[0]} & {e for _, e in spans[1]}):
            start = groups[-1][0] if groups else 0
            groups.append((cut, "|".join(
                ",".join(str(i) for i, (_, e) in zip(ids, side) if start < e <= cut)
                for ids, side in zip((ids_a, ids_b), spans))))
        found.append((doc_id, len(ids_a), len(ids_b), links, [g for _, g in groups]))
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [(i, n_a, n_b, len(groups), len(links), sum(counts[p] == best[p[1]] for p in links),
             sum(counts[p] for p in links), sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for i, n_a, n_b, links, groups in found]


@pytest.mark.parametrize("block_bytes", [8 << 20, 300])
def test_alignment_equals_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", block_bytes)
    rows = list(enumerate(odd_texts(3, 400)))
    rows += [(900, None), (901, ""), (902, "aaaa aaaaaaa aaa  aaaaa"), (902, "aaaa aaaaaaa aaa  aaaaa"),
             (None, "internationalization of words"), (903, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).withColumns(
        {c: F.lit("own") for c in ("block", "pair", "n", "n_a")})
    got = [tuple(r) for r in align_documents(docs, A, B).collect()]
    assert sorted(got, key=str) == sorted(brute_force(rows), key=str)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert align_documents(none, A, B).count() == 0


def test_workers_give_back_memory_after_each_block(monkeypatch):
    released = []

    class Pool:
        def release_unused(self):
            released.append(True)

    class Task:
        get = staticmethod(lambda: Task)
        partitionId = staticmethod(lambda: 0)

    class Shared:
        def __init__(self, path):
            self.value = open(path, "rb").read()

    monkeypatch.setattr(token_alignment, "TaskContext", Task)
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 8)
    monkeypatch.setattr(token_alignment.pa, "default_memory_pool", Pool)
    batch = token_alignment.pa.record_batch({"doc_id": [1, 2, 3], "text": ["one text", "two text", "a third"]})
    assert len(list(token_alignment._blocks(Shared(A), Shared(B))(iter([batch])))) == len(released) == 3
