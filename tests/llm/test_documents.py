"""Operators over documents, against plain Python on small made-up tables."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tabforge.llm.line_templates import drop_recurring_lines
from tabforge.llm.mixing import mix_documents, mixed_sizes
from tabforge.llm.pieces import Segmenter, decode, encode_documents, read_vocabulary
from tabforge.llm.quality import drop_low_quality, quality_decisions
from tabforge.llm.simhash import covering_masks, drop_near_duplicates, near_duplicate_groups

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def documents(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    full = [(i, t, "en", s, None if t is None else len(t)) for i, t, s in rows]
    extra = ["row", "rate", "seed", "size", "gone", "quality", "evidence", "component_id", "n"]
    return spark.createDataFrame(full, SCHEMA).withColumns({c: F.lit("own") for c in extra})


def prose(rng, words=60):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(5)
    base = [prose(rng) for _ in range(12)]
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(base)]
    rows += [(20, base[0], "s0"), (21, base[0] + " extra", None), (22, None, None), (23, "", "s1"),
             (24, " \t\n ", "s1"), (25, "one two", "s2"), (26, "ONE two", "s2"),
             (27, prose(rng, 30_000), "s2"), (3, base[3], "s0")]
    return rows


def test_fingerprints_and_groups_match_brute_force(spark, odd_rows):
    def bits(text):
        words = (text or "").encode().lower().split()
        n = min(3, len(words)) or 1
        h = [xxhash.xxh64_intdigest(b" ".join(words[i:i + n]), 42)
             for i in range(len(words) - n + 1)]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    want = {i: bits(t) for i, t, _ in odd_rows}
    group = {i: i for i in want}
    for _ in want:
        for a in want:
            for b in want:
                if (want[a] ^ want[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicate_groups(documents(spark, odd_rows)).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == want
    assert {r.doc_id: r.component_id for r in got} == group
    kept = drop_near_duplicates(documents(spark, odd_rows))
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_large_groups_are_compared_in_tiles(spark):
    rng = random.Random(1)
    text = prose(rng, 400)
    rows = [(i, text + f" tail{i}", "s") for i in range(60)]
    whole = near_duplicate_groups(documents(spark, rows)).collect()
    tiled = near_duplicate_groups(documents(spark, rows), tile_rows=4).collect()
    assert sorted(whole) == sorted(tiled) and len({r.component_id for r in whole}) < 60


def test_covering_masks_keep_no_close_pair_apart():
    masks = covering_masks(2)
    for i in range(64):
        for j in range(i, 64):
            differing = (1 << i) | (1 << j)
            assert any(differing & m % (1 << 64) == 0 for m in masks)


def test_mix_fills_targets(spark, odd_rows):
    docs = documents(spark, odd_rows)
    got = mixed_sizes(docs).collect()
    size = {i: len((t or "").encode().split()) for i, t, _ in odd_rows}
    total, sizes, weights = 0, Counter(), {"s0": 1, "s1": 2, "s2": 3, None: 1}
    for i, t, s in odd_rows:
        sizes[s] += size[i]
        total += size[i]
    target, left, open_ = {}, total, set(weights)
    while full := {s for s in open_ if 3 * sizes[s] <= left * weights[s]
                   / sum(weights[o] for o in open_)}:
        target |= {s: 3 * sizes[s] for s in full}
        left, open_ = left - sum(3 * sizes[s] for s in full), open_ - full
    target |= {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
    assert len(got) == len(odd_rows)
    assert all(r["size"] == size[r.doc_id] and r.source_size == sizes[r.source] for r in got)
    assert all(r.target == pytest.approx(target[r.source]) for r in got)
    assert all(r.taken == r.copies * r["size"] <= 3 * r["size"] for r in got)
    assert sorted(got, key=str) == sorted(mixed_sizes(docs).collect(), key=str)
    copies = Counter({k: v for k, v in Counter(r.doc_id for r in got for _ in range(r.copies)).items()})
    assert copies == Counter(r.doc_id for r in mix_documents(docs).collect())


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, int(rng.lognormvariate(3, 1)) + 1), f"s{i % 4}") for i in range(400)]
    taken, target = Counter(), {}
    for r in mixed_sizes(documents(spark, rows)).collect():
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] / target[s] - 1) < 0.03 for s in target)


def test_recurring_lines_go_and_the_rest_stays(spark):
    rng = random.Random(4)
    own = [prose(rng, 40) for _ in range(9)]
    # A made-up footer with a name, a number and a date that vary.
    footer = ["Posted in the harbour news by {} on day {} of the year".format(n, d)
              for n, d in zip(["anna", "anna", "bo", "anna", "anna"], range(5))]
    rows = [(i, f"{own[i]}\n{footer[i]}\nok", "s") for i in range(5)]
    rows += [(5, own[5], "s"), (6, None, "s"), (7, "", "s"), (8, footer[0], "s")]
    got = {r.doc_id: r for r in drop_recurring_lines(documents(spark, rows)).collect()}
    assert got[0].text == rows[0][1]  # the first document keeps its line
    assert all(got[i].text == own[i] for i in range(1, 5))
    assert [got[i].text for i in (5, 6, 7, 8)] == [own[5], None, "", ""]
    assert got[1].n_chars == len(got[1].text) and got[1].gone == "own"


def test_recurring_lines_go_whatever_their_share(spark):
    rng = random.Random(9)
    # Made-up pages with one line of their own and the same long and short footer lines.
    footer = ["about this site", "", "contact us by mail or by phone", "home", "12"]
    rows = [(i, "\n".join([prose(rng, 4), *footer]), "s") for i in range(6)]
    rows += [(i, "\n".join(footer), "s") for i in (7, 8)] + [(None, rows[1][1], "s")]
    got = {r.doc_id: r.text for r in drop_recurring_lines(documents(spark, rows)).collect()}
    assert got[0] == rows[0][1] and got[None] == rows[1][1]
    assert all(got[i] == rows[i][1].split("\n")[0] + "\n" for i in range(1, 6))
    assert got[7] == got[8] == ""


def test_recurring_lines_match_brute_force(spark):
    rng = random.Random(11)
    shared = [prose(rng, n) for n in (1, 2, 5, 9, 30)]  # no digits, so templates are the lines
    texts = {i: [rng.choice(shared) if rng.random() < 0.3 else prose(rng, rng.randint(1, 12))
                 for _ in range(rng.randint(1, 30))] for i in range(40)}
    has = {line: sorted(i for i, lines in texts.items() if line in lines)
           for lines in texts.values() for line in lines}
    want = {i: "\n".join(x for x in lines if len(has[x]) < 3 or has[x][0] == i)
            for i, lines in texts.items()}
    rows = [(i, "\n".join(lines), "s") for i, lines in texts.items()]
    got = {r.doc_id: r.text for r in drop_recurring_lines(documents(spark, rows)).collect()}
    assert got == want


def test_quality_on_held_out_documents(spark):
    rng = random.Random(6)
    good = [prose(rng, rng.randint(20, 90)).capitalize() + "." for _ in range(150)]
    bad = [prose(rng, rng.randint(20, 90)).upper().replace(" ", "!! ") for _ in range(50)]
    rows = [(i, t, f"s{i % 5}") for i, t in enumerate(good + bad)] + [(900, None, None)]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 200, 2)] + [(1, None)],
                                   "doc_id long, quality int")
    got = {r.doc_id: r.kept for r in quality_decisions(docs, labels).collect()}
    assert len(got) == 201 and all(got[i] == (i < 150) for i in range(1, 200, 2))
    kept = drop_low_quality(docs, labels)
    assert kept.columns == docs.columns and kept.count() == sum(got.values())
    assert drop_low_quality(docs, labels.limit(0)).count() == 201  # no labels, no rejections


def test_sparse_sites_lean_on_the_global_mean(spark):
    rng = random.Random(8)
    clean, shout = (lambda: prose(rng, 40)), (lambda: prose(rng, 40).upper() + "!!!!")
    rows = [(i, clean(), "good") for i in range(80)] + [(100 + i, shout(), "bad") for i in range(80)]
    rows += [(200, clean(), "new"), (201, clean(), "bad")]
    labels = spark.createDataFrame([(i, int(i < 100)) for i in (*range(40), *range(100, 140))],
                                   "doc_id long, quality int")
    prior = {r.doc_id: r.prior for r in quality_decisions(documents(spark, rows), labels).collect()}
    assert prior[100] < prior[200] < prior[0] and prior[200] == pytest.approx(0.5, abs=0.05)


def test_pieces_restore_texts_and_score_best(spark, odd_rows):
    rows = odd_rows + [(40, "a▁b  c 日本 \U0001f600\x00", "s"), (41, "  lead", "s")]
    vocabulary = read_vocabulary(PIECES)
    coded = encode_documents(documents(spark, rows), PIECES)
    texts = {i: t for i, t, _ in rows}
    for r in coded.withColumn("back", decode(F.col("piece_ids"), vocabulary)).collect():
        assert r.back == texts[r.doc_id] and r.restored in (True, None)
        assert r.n_pieces == (None if r.piece_ids is None else len(r.piece_ids))

    segmenter = Segmenter(vocabulary)
    score = {i: s for i, s in vocabulary.pieces.values()}

    def best(text):  # every segmentation, position by position
        total = [0.0] + [-np.inf] * len(text)
        for end in range(1, len(text) + 1):
            for start in range(end):
                piece = vocabulary.pieces.get(text[start:end])
                if piece:
                    total[end] = max(total[end], total[start] + piece[1])
            total[end] = max(total[end], total[end - 1]
                             + segmenter.worst * len(text[end - 1].encode()))
        return total[-1]

    for text in (" internationalization", " größer", " unbelievable日x"):
        found = sum(score.get(i, segmenter.worst) for i in segmenter.segment(text))
        assert found == pytest.approx(best(text))


def test_empty_tables(spark, odd_rows):
    none = documents(spark, odd_rows).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (near_duplicate_groups(none), drop_near_duplicates(none), mixed_sizes(none),
                   mix_documents(none), drop_recurring_lines(none), drop_low_quality(none, labels),
                   encode_documents(none, PIECES)):
        assert result.count() == 0
