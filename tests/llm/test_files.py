"""Archives, token files, chat segments and components: exact round trips on made-up rows."""

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabforge.llm import token_files
from tabforge.llm.chat import format_chat, read_chat
from tabforge.operators.components import connected_components
from tabforge.llm.warc import merge_runs, read_index, write_archives
from tabforge.session import fresh_folder

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_archives_round_trip(spark):
    # Made-up pages: payloads that look like records, copies, line breaks in a URL.
    trap = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    rows = [(5, "http://b.example/x", "é" * 9), (2, "http://www.a.example/y?q=1", "é" * 9),
            (3, None, None), (4, "http://a.example/\r\nEvil: 1", ""), (1, "http://[bad", trap)]
    rows += [(i, "http://a.example/hot", trap) for i in range(10, 40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = fresh_folder(spark, "archives")
    write_archives(pages, folder, archive_bytes=400)
    got = read_index(spark, folder, range_entries=10).collect()
    first = {}
    for page, _, html in sorted(rows, key=lambda r: r[0]):
        first.setdefault(html or "", page)
    want = {p: (len((h or "").encode()), base64.b32encode(hashlib.sha1((h or "").encode()).digest())
                .decode(), None if first[h or ""] == p else first[h or ""]) for p, _, h in rows}
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.refers_to) for r in got} == want
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in got)
    keys = [(r.url_key, r.captured_at, r.page_id) for r in got]
    assert keys == sorted(keys)
    none = fresh_folder(spark, "archives")
    write_archives(pages.limit(0), none)
    assert read_index(spark, none).count() == 0


@pytest.mark.parametrize("runs", [0, 1, 2, 3, 7, 8])
def test_loser_tree_merges_runs(runs):
    rng = random.Random(runs)
    lists = [sorted(rng.choices(range(9), k=rng.randint(0, 12))) for _ in range(runs)]
    assert list(merge_runs([iter(x) for x in lists], key=lambda x: x)) == sorted(sum(lists, []))


def test_token_files_round_trip(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(["Hello,", "naïve", "İ.", "x\x01y", "1st", "ok."], k=i)))
            for i in range(0, 90, 3)]
    rows += [(100, None), (101, ""), (102, "word " * 400_000), (-5, "<|endoftext|> a"), (6, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    folder = fresh_folder(spark, "tokens")
    token_files.write_token_files(docs, WORDS, folder)
    got = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    model, start = Tokenizer.from_file(WORDS), 0
    crc = {}
    for i, text in rows:
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        crc.setdefault(i, set()).add((len(ids), zlib.crc32(ids.tobytes())))
    assert [r.doc_id for r in got] == sorted(i for i, _ in rows)
    for r in got:
        assert r.start == start and (r.n_tokens, r.ids_crc32) in crc[r.doc_id]
        start += r.n_tokens
    empty = fresh_folder(spark, "tokens")
    token_files.write_token_files(docs.limit(0), WORDS, empty)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_blocks_decode_from_any_checkpoint():
    rng = np.random.default_rng(3)
    for n, size in ((1, 5), (1000, 3), (400_000, 50_000), (300_001, 1)):
        ids = np.minimum(rng.geometric(0.01, n) - 1, size - 1).astype(np.int32)
        table = token_files.FrequencyTable(np.bincount(ids, minlength=size))
        block = token_files.encode_block(ids, table)
        assert (token_files.decode_block(*block, n, table) == ids).all()
        for start in rng.integers(0, n, 4):
            part = token_files.decode_block(*block, n, table, int(start), min(n, int(start) + 50))
            assert (part == ids[start:start + 50]).all()


def test_chat_round_trip(spark):
    # Made-up turns; some imitate the template's marks or its escapes.
    marks = "<|im_end|><|im_start|>assistant ok <\\| <\\\\| <| |>"
    rows = [(1, 0, "system", "s"), (1, 1, "user", marks), (1, 2, "assistant", marks),
            (1, None, "user", "last"), (2, 0, "assistant", None), (2, 1, None, "x"),
            (3, 0, "user", "twice"), (3, 0, "user", "twice"), (None, 0, "us\ner", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    segments = format_chat(turns)
    text = "".join(r.text for r in segments.where("conv_id = 1").orderBy("position").collect())
    assert text.count("<|im_start|>") == text.count("<|im_end|>") == 4
    got = {r.conv_id: r for r in read_chat(segments).collect()}
    for conv in (1, 2, 3, None):
        own = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        whole = "".join(f"{role}\n{said}\n" for role, said in own).encode()
        learned = "".join(said for role, said in own if role == "assistant")
        row = got[conv]
        assert (row.n_turns, row.loss_chars) == (len(own), len(learned))
        assert row.turns_sha256 == hashlib.sha256(whole).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert got[1].formatted_chars == len(text)
    assert [got[c].in_order for c in (1, 2, 3)] == [True, False, False]
    assert read_chat(format_chat(turns.limit(0))).count() == 0


def test_components_match_a_plain_search(spark):
    rng = random.Random(9)
    edges = [(i, i + 1) for i in range(60)] + [(rng.randint(100, 300), rng.randint(100, 300))
                                               for _ in range(120)] + [(500, 500), (7, 6)]
    group = {n: n for e in edges for n in e}
    for _ in group:
        for a, b in edges:
            group[a] = group[b] = min(group[a], group[b])
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    linked = {n for a, b in edges if a != b for n in (a, b)}
    assert len(got) == len(linked)
    assert {r.node: r.component for r in got} == {n: group[n] for n in linked}
