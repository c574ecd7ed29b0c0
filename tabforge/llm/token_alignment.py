"""Aligning the tokens of two tokenizers over a corpus.

Where tokens of both end at the same byte, the text is cut into groups. Two tokens are
linked if their byte ranges overlap. Most groups are one token of each tokenizer with the
same bytes: an array from the first vocabulary to the second, made beforehand, tells these
apart, and their links are counted in arrays as long as the vocabulary. Only the other
links are counted in a shuffle.

Documents are aligned in blocks. A block keeps its texts as numbers of parts and each part's
links as numbers of pairs. So a pair's corpus-wide count is looked up once per block, however
many documents or links have it.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.word_parts import PartNumbers, byte_slices, split_texts
from tabforge.session import fresh_folder, ship_package

BLOCK_BYTES = 4 << 20
PART_BYTES = 1 << 18
SPACE_SIGN = "▁"

BLOCK = ("block long, doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, "
         "groups_sha256 array<string>, text_ends binary, parts binary, part_ends binary, "
         "part_pairs binary, pairs binary, same array<struct<id: int, n: long>>, "
         "other array<struct<pair: long, n: long>>")
DOCUMENT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
            "count_sum long, groups_sha256 string")


@dataclass(frozen=True)
class Side:
    """One tokenizer: how it encodes strings, and the bytes of each of its ids."""

    encode: Callable[[list[str]], list[list[int]]]
    token_bytes: list[bytes]


def byte_level_side(definition: bytes) -> Side:
    """A byte-level model of the tokenizers library. Special tokens in texts are plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
    from tokenizers import Tokenizer

    model = Tokenizer.from_buffer(definition)
    model.encode_special_tokens = True
    # Printable bytes stand for themselves, the others for the code points from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain}
    letters |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    known = {i: bytes(letters[c] for c in token) if letters.keys() >= set(token) else b""
             for token, i in model.get_vocab().items()}

    def encode(parts: list[str]) -> list[list[int]]:
        found = model.encode_batch_fast([" " + part for part in parts], add_special_tokens=False)
        return [f.ids for f in found]

    return Side(encode, [known.get(i, b"") for i in range(max(known) + 1)])


def pieces_side(definition: bytes) -> Side:
    """A sentencepiece model, which puts a space before each string itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=definition)

    def as_bytes(i: int) -> bytes:
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        if model.is_control(i) or model.is_unknown(i):
            return b""
        return piece.replace(SPACE_SIGN, " ").encode()

    return Side(lambda parts: model.encode(parts, num_threads=1),
                [as_bytes(i) for i in range(model.vocab_size())])


def same_bytes(a: Side, b: Side) -> np.ndarray:
    """For each id of ``a`` the id of ``b`` with the same bytes, or -1."""
    ids = {token: i for i, token in reversed(list(enumerate(b.token_bytes))) if token}
    return np.array([ids.get(token, -1) for token in a.token_bytes])


def _lengths(lists: list) -> np.ndarray:
    return np.fromiter(map(len, lists), np.int64, len(lists))


def _restores(ids: list[list[int]], side: Side, want: list[bytes]) -> np.ndarray:
    """For each list of ids, whether their bytes are those it should stand for."""
    texts = [b"".join(map(side.token_bytes.__getitem__, found)) for found in ids]
    return np.fromiter(map(eq, texts, want), bool, len(want))


def _texts(ids: np.ndarray, ends: np.ndarray, names: pa.Array) -> pa.Array:
    """For each run of ids, ending at ``ends``, their decimal forms with commas between."""
    lists = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32),
                                     names.take(pa.array(ids)))
    return pc.binary_join(lists, ",")


class Aligner:
    """Aligns texts part by part and remembers the parts it has seen."""

    def __init__(self, a: Side, b: Side):
        self.a, self.b, self.seen = a, b, PartNumbers(8 << 20)
        self.same = same_bytes(a, b)
        self.size_a, self.size_b = (np.array([len(t) for t in s.token_bytes]) for s in (a, b))
        self.names = pa.array(map(str, range(max(len(self.size_a), len(self.size_b)))))
        self.forget()

    def forget(self) -> None:
        self.seen.forget()
        # By part: tokens of a and b, groups, whether the bytes agree; then links and texts.
        self.facts = np.empty((0, 4), dtype=np.int64)
        self.link_ends = np.zeros(1, dtype=np.int64)
        self.links = np.empty(0, dtype=np.int64)
        self.groups = pa.array([], pa.large_string())  # a long text's groups may pass 2 GB

    def number(self, parts: pa.Array) -> np.ndarray:
        """The number of each part, after aligning those that are new."""
        numbers, new = self.seen.number(parts)
        for start, length in byte_slices(new, PART_BYTES):
            self._learn(new.slice(start, length).to_pylist())
        return numbers

    def _learn(self, parts: list[str]) -> None:
        found_a, found_b = self.a.encode(parts), self.b.encode(parts)
        want = [b" " + part.encode() if part else b"" for part in parts]
        good = _restores(found_a, self.a, want) & _restores(found_b, self.b, want)
        for i in np.flatnonzero(~good):
            found_a[i], found_b[i], want[i] = [], [], b""
        n_a, n_b = _lengths(found_a), _lengths(found_b)
        ids_a, ids_b = (np.fromiter(chain.from_iterable(x), np.int64) for x in (found_a, found_b))
        ends_a, ends_b = np.cumsum(self.size_a[ids_a]), np.cumsum(self.size_b[ids_b])
        # A part's last tokens end together, so no group or link reaches into the next part.
        part_ends = np.cumsum(_lengths(want))
        spans = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        again = np.diff(spans, prepend=0) == 0  # no token is empty, so both sides end here
        cuts, spans = spans[again], spans[~again]
        stop_a, stop_b = (np.searchsorted(ends, cuts, "right") for ends in (ends_a, ends_b))
        groups = pc.binary_join_element_wise(_texts(ids_a, stop_a, self.names),
                                             _texts(ids_b, stop_b, self.names), "|")
        group_ends = np.searchsorted(cuts, part_ends, "right")
        by_part = pa.ListArray.from_arrays(np.concatenate([[0], group_ends]).astype(np.int32), groups)
        # Between two neighbouring token ends, one token of each side overlap: a link.
        link_a, link_b = (ids[np.searchsorted(ends, spans)] for ids, ends in
                          ((ids_a, ends_a), (ids_b, ends_b)))
        self.facts = np.concatenate([self.facts, np.stack(
            [n_a, n_b, np.diff(group_ends, prepend=0), good], axis=1)])
        closed = pc.binary_join_element_wise(pc.binary_join(by_part, ";"), "", ";")
        self.groups = pa.concat_arrays([self.groups, closed.cast(pa.large_string())])
        self.link_ends = np.concatenate(
            [self.link_ends, len(self.links) + np.searchsorted(spans, part_ends, "right")])
        self.links = np.concatenate([self.links, link_a * len(self.size_b) + link_b])

    def block(self, texts: pa.Array) -> dict:
        """Everything about a block of texts that doesn't depend on other blocks."""
        if self.seen.full():
            self.forget()
        split = split_texts(texts, False)
        numbers = self.number(split.flatten())
        ends = np.cumsum(pc.list_value_length(split).to_numpy()).astype(np.int64)
        bad = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(self.facts[numbers, 3] == 0)])[ends],
                                     prepend=0))
        if len(bad):  # a text that one side can't give back has no tokens at all
            owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
            keep = ~np.isin(owner, bad)
            numbers = numbers[keep]
            ends = np.cumsum(np.bincount(owner[keep], minlength=len(ends)))
        starts = np.concatenate([[0], ends[:-1]])
        sums = np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(self.facts[numbers, :3], axis=0)])
        totals = sums[ends] - sums[starts]
        # Taken together, the parts' groups lie one after another, each with a closing mark.
        _, offsets, data = self.groups.take(pa.array(numbers)).buffers()
        at, data = np.frombuffer(offsets, "<i8") if len(numbers) else ends[:1], memoryview(data or b"")
        digests = [sha256(data[at[i]:at[j] - 1]).hexdigest() if i < j else ""
                   for i, j in zip(starts, ends)]

        parts, local, times = np.unique(numbers, return_inverse=True, return_counts=True)
        first, n_links = self.link_ends[parts], np.diff(self.link_ends)[parts]
        part_ends = np.cumsum(n_links)
        links = self.links[np.repeat(first - part_ends + n_links, n_links) + np.arange(n_links.sum())]
        pairs, part_pairs = np.unique(links, return_inverse=True)
        counts = np.bincount(part_pairs, np.repeat(times, n_links), len(pairs)).astype(np.int64)
        id_a, id_b = np.divmod(pairs, len(self.size_b))
        is_same = self.same[id_a] == id_b
        in_vocabulary = np.zeros(len(self.same), dtype=np.int64)
        in_vocabulary[id_a[is_same]] = counts[is_same]
        return {"totals": totals, "digests": digests, "text_ends": ends, "parts": local,
                "part_ends": part_ends, "part_pairs": part_pairs, "pairs": pairs,
                "same": in_vocabulary, "other": (pairs[~is_same], counts[~is_same])}


@lru_cache(maxsize=1)
def aligner(definition_a: bytes, definition_b: bytes) -> Aligner:
    """The worker's own aligner, which later tasks find with the parts it has seen."""
    return Aligner(byte_level_side(definition_a), pieces_side(definition_b))


def _row(values: pa.Array) -> pa.ListArray:
    """One row that holds all values."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def _counts(name: str, ids: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return _row(pa.StructArray.from_arrays([pa.array(ids), pa.array(counts)], names=[name, "n"]))


def _blocks(a, b):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch.column("text")
            for run in byte_slices(texts, BLOCK_BYTES):
                found = aligner(a.value, b.value).block(pc.fill_null(texts.slice(*run), ""))
                same = np.flatnonzero(found["same"])
                n_a, n_b, n_groups = (_row(pa.array(x)) for x in found["totals"].T)
                columns = {
                    "block": [number], "doc_ids": _row(batch.column("doc_id").slice(*run)),
                    "n_a": n_a, "n_b": n_b, "n_groups": n_groups,
                    "groups_sha256": _row(pa.array(found["digests"], pa.string())),
                    **{c: [found[c].astype("<i4").tobytes()]
                       for c in ("text_ends", "parts", "part_ends", "part_pairs")},
                    "pairs": [found["pairs"].astype("<i8").tobytes()],
                    "same": _counts("id", same.astype(np.int32), found["same"][same]),
                    "other": _counts("pair", *found["other"])}
                yield pa.record_batch(list(map(pa.array, columns.values())), names=list(columns))
                number += 1
                del found, columns, n_a, n_b, n_groups
                # Workers stay alive between tasks. What a block took is not to be held until then,
                # when the shuffles need the executor's memory.
                pa.default_memory_pool().release_unused()
    return blocks


def _documents(same_map, same_counts, best, size_b: int):
    """Per document, sums over its links, once the corpus-wide counts of all pairs are known."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {c: batch.column(c)[row] for c in batch.schema.names}
                ends, parts, part_ends, part_pairs = (
                    np.frombuffer(block[c].as_buffer(), "<i4").astype(np.int64)
                    for c in ("text_ends", "parts", "part_ends", "part_pairs"))
                pairs = np.frombuffer(block["pairs"].as_buffer(), "<i8")
                id_a, id_b = np.divmod(pairs, size_b)
                counts = np.where(same_map.value[id_a] == id_b, same_counts.value[id_a], 0)
                if block["found"].is_valid:
                    found = block["found"].values.flatten()
                    counts[np.searchsorted(pairs, found[0].to_numpy())] = found[1].to_numpy()
                by_pair = np.stack([np.ones_like(counts), counts == best.value[id_b], counts], axis=1)
                by_part = _run_sums(by_pair[part_pairs], part_ends)
                sums = _run_sums(by_part[parts], ends)
                yield pa.record_batch(
                    [block["doc_ids"].values, *(block[c].values for c in ("n_a", "n_b", "n_groups")),
                     *map(pa.array, sums.T), block["groups_sha256"].values],
                    names=[c.split()[0] for c in DOCUMENT.split(", ")])
    return documents


def _run_sums(rows: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of the rows of each run, given where the runs end."""
    total = np.concatenate([np.zeros((1, rows.shape[1]), np.int64), np.cumsum(rows, axis=0)])
    return np.diff(total[ends], axis=0, prepend=0)


def align_documents(docs: DataFrame, byte_level_file: str, pieces_file: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every row of ``docs`` (doc_id, text).

    ``byte_level_file`` is a byte-level model of the tokenizers library (a), ``pieces_file``
    a sentencepiece model that puts a space before texts (b). Both encode a space and the text.
    Result: doc_id; n_a and n_b, the tokens; n_groups; n_links, pairs of tokens whose bytes
    overlap; n_best, links whose pair of ids is linked more often in the corpus than (or as
    often as) any other with the same id of b; count_sum, how often the pairs of all links
    are linked in the corpus; groups_sha256, of the ids as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that either side can't give back byte for byte, have no
    tokens: zeros and an empty digest. Repeated rows give repeated rows, a null doc_id is
    kept and other columns are ignored. Aligned blocks are kept in the session's workspace.
    """
    spark = docs.sparkSession
    ship_package(spark)
    a, b = (open(path, "rb").read() for path in (byte_level_file, pieces_file))
    side_a, side_b = byte_level_side(a), pieces_side(b)
    share = spark.sparkContext.broadcast
    folder = fresh_folder(spark, "aligned")
    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .mapInArrow(_blocks(share(a), share(b)), BLOCK).write.parquet(folder))
    blocks = spark.read.schema(BLOCK).parquet(folder)

    # Both tables have at most a row per entry of a vocabulary.
    same = same_bytes(side_a, side_b)
    same_counts = _by_id(blocks.select(F.inline("same")).groupBy("id").agg(F.sum("n").alias("n")),
                         len(same))
    other = blocks.select("block", F.inline("other"))
    totals = other.groupBy("pair").agg(F.sum("n").alias("n"))
    size_b = len(side_b.token_bytes)
    best = _by_id(totals.groupBy((F.col("pair") % size_b).cast("int").alias("id"))
                  .agg(F.max("n").alias("n")), size_b)
    np.maximum.at(best, same[same >= 0], same_counts[same >= 0])

    found = (other.select("block", "pair").join(totals, "pair")
             .groupBy("block").agg(F.collect_list(F.struct("pair", "n")).alias("found")))
    return (blocks.drop("same", "other").join(found, "block", "left")
            .mapInArrow(_documents(share(same), share(same_counts), share(best), size_b), DOCUMENT))


def _by_id(rows: DataFrame, size: int) -> np.ndarray:
    values = np.zeros(size, dtype=np.int64)
    found = rows.toPandas()
    values[found["id"].to_numpy(dtype=np.int64)] = found["n"].to_numpy(dtype=np.int64)
    return values
