"""Token ids of whole corpora in compressed files that can be read in parallel.

The ids of all documents, in ascending doc_id order, are cut into blocks. A block is coded
with a range asymmetric numeral system (rANS): one frequency table, counted over the whole
corpus, is shared by all blocks, and neighbouring ids of a block go to different lanes that
write to one stream in turn, so numpy codes a step of all lanes at once. Blocks depend on
nothing but the table. Each has a checksum and, every ``CHECKPOINT_STEPS`` steps, a
checkpoint from which decoding can start. The container is Parquet, a row per block.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.llm.word_ids import WordIds
from tabforge.operators.joins import bounded_broadcast
from tabforge.session import fresh_folder, ship_package

LANES = 1024
CHECKPOINT_STEPS = 128
BLOCK_IDS = 1 << 18
LOWEST = np.uint64(1 << 31)  # a lane's state stays at or above this
WORD = np.uint64(32)  # bits that a lane moves to or from the stream at once
WORDS_TOGETHER = 500
ROWS_AT_ONCE = 4096
SEPARATOR = "\x01"

TOKENS = "doc_id long, part int, before long, ids binary"
BLOCK = ("part int, before long, n_ids long, doc_ids array<long>, lengths array<long>, "
         "lanes int, words binary, states binary, checksum long")
BLOCK_SCHEMA = pa.schema([
    ("part", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("lanes", pa.int32()), ("words", pa.binary()), ("states", pa.binary()),
    ("checksum", pa.int64())])
DOCUMENT = "doc_id long, part int, before long, n_tokens long, ids_crc32 long"


class Tokenizer:
    """A tokenizers model that encodes every different word once and remembers its ids.

    The model must treat white space as a boundary that leaves no token behind, as models
    with word-end marks do; then a text's ids are the ids of its words, one after another.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer as Model

        self.model = Model.from_str(definition)
        self.between = self._ids([SEPARATOR])[0]
        mark = json.loads(definition)["model"].get("end_of_word_suffix")
        ends = {i for piece, i in self.model.get_vocab().items() if mark and piece.endswith(mark)}
        self.closes = np.isin(np.arange(self.model.get_vocab_size()), list(ends))
        self.known = WordIds(self._learn)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        found = self.model.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(f.ids, dtype=np.int32) for f in found]

    def _together(self, words: list[str], letters: bool) -> tuple[list, list]:
        """Ids of many words from one text, and how many belong to each.

        A word of letters ends with its first word-end mark, others need a separator. Some
        words hold marks or separators of their own; they show in the count, and then each
        word is encoded by itself.
        """
        ids, = self._ids([(" " if letters else f" {SEPARATOR} ").join(words)])
        if letters:
            lengths = np.diff(np.flatnonzero(self.closes[ids]), prepend=-1)
        else:
            gaps = np.flatnonzero(ids == self.between)
            lengths = np.diff(gaps, prepend=-1, append=len(ids)) - 1
            ids = np.delete(ids, gaps)
        if len(lengths) == len(words):
            return [ids], [lengths]
        single = self._ids(words)
        return single, [[len(ids) for ids in single]]

    def _learn(self, words: pa.Array) -> tuple[np.ndarray, list, list]:
        letters = pc.match_substring_regex(words, r"^\p{L}+$").to_numpy(zero_copy_only=False)
        letters &= self.closes.any()
        order, found, sizes = np.argsort(~letters, kind="stable"), [], []
        words = words.take(pa.array(order))
        for start, stop, kind in ((0, letters.sum(), True), (letters.sum(), len(words), False)):
            for i in range(start, stop, WORDS_TOGETHER):
                ids, lengths = self._together(
                    words[i:min(stop, i + WORDS_TOGETHER)].to_pylist(), kind)
                found += ids
                sizes += lengths
        return order, found, sizes

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each text closed by ``end_id``, and where each text ends."""
        # Punctuation that closes a word is a token apart in any case; so fewer words differ.
        # The one letter whose lower case ends with a mark, which could join it, is left out.
        spaced = pc.replace_substring_regex(pc.fill_null(texts, ""),
                                            r"([^\P{L}İ])([.,]+)([ \n]|$)", r"\1 \2\3")
        ids, ends = self.known.encode(pc.ascii_split_whitespace(spaced))
        return np.insert(ids, ends, end_id), ends + np.arange(1, len(texts) + 1)


@lru_cache(maxsize=1)
def tokenizer(definition: str) -> Tokenizer:
    """The worker's own tokenizer, which later tasks find with the words it has seen."""
    return Tokenizer(definition)


class FrequencyTable:
    """Shares of 2^bits slots per id: at least one for every id that occurs."""

    def __init__(self, counts: np.ndarray):
        self.bits = max(12, int(counts.size).bit_length() + 2)
        slots, seen = 1 << self.bits, counts > 0
        share = np.where(seen, np.maximum(1, counts * ((slots - seen.sum()) / counts.sum())), 0)
        self.share = share.astype(np.uint64)
        self.share[np.argmax(self.share)] += np.uint64(slots) - self.share.sum()
        self.first = np.concatenate([[0], np.cumsum(self.share)[:-1]]).astype(np.uint64)
        self.id_of_slot = np.repeat(np.arange(counts.size, dtype=np.int32),
                                    self.share.astype(np.int64))


def encode_block(ids: np.ndarray, table: FrequencyTable) -> tuple[int, bytes, bytes]:
    """(lanes, words, checkpoints): the stream, and per checkpoint its place and all states."""
    lanes, bits = min(LANES, len(ids)), np.uint64(table.bits)
    steps = -(-len(ids) // lanes)
    grid = np.full(steps * lanes, ids[-1])
    grid[:len(ids)] = ids
    share, first = table.share[grid], table.first[grid]
    share, first = share.reshape(steps, lanes), first.reshape(steps, lanes)
    # A state at or above its limit would leave 63 bits when the id is pushed.
    limit = share << (np.uint64(63) - bits)
    state, words, marks, written = np.full(lanes, LOWEST), [], [], 0
    for step in range(steps - 1, -1, -1):
        full = state >= limit[step]
        words.append(state[full].astype(np.uint32))  # the low half
        written += len(words[-1])
        state[full] >>= WORD
        whole, rest = np.divmod(state, share[step])
        state = (whole << bits) + rest + first[step]
        if step % CHECKPOINT_STEPS == 0:
            marks.append(np.concatenate([[np.uint64(written)], state]))
    words, marks = np.concatenate(words[::-1]), np.stack(marks[::-1])
    marks[:, 0] = np.uint64(written) - marks[:, 0]
    return lanes, words.astype("<u4").tobytes(), marks.astype("<u8").tobytes()


def decode_block(lanes: int, words: bytes, states: bytes, n_ids: int, table: FrequencyTable,
                 start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block, decoded from the last checkpoint before them."""
    stop, bits = n_ids if stop is None else stop, np.uint64(table.bits)
    stream = np.frombuffer(words, "<u4").astype(np.uint64)
    marks = np.frombuffer(states, "<u8").reshape(-1, lanes + 1)
    mark = start // lanes // CHECKPOINT_STEPS
    at, state = int(marks[mark, 0]), marks[mark, 1:].copy()
    begin, slots = mark * CHECKPOINT_STEPS, np.uint64((1 << table.bits) - 1)
    out = np.empty((-(-stop // lanes) - begin, lanes), dtype=np.int32)
    for row in out:
        slot = state & slots
        row[:] = table.id_of_slot[slot]
        state = table.share[row] * (state >> bits) + slot - table.first[row]
        low = np.flatnonzero(state < LOWEST)
        state[low] = (state[low] << WORD) | stream[at:at + len(low)]
        at += len(low)
    return out.ravel()[start - begin * lanes:stop - begin * lanes]


def _tokens(definition: str, end_id: int, kind: str):
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                ids, ends = tokenizer(definition).encode(rows.column("text"), end_id)
                cuts = np.concatenate([[0], ends]) * np.dtype(kind).itemsize
                packed = pa.Array.from_buffers(
                    pa.large_binary(), len(ends),
                    [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(ids.astype(kind))])
                yield pa.record_batch(
                    [rows.column("doc_id"), rows.column("part"),
                     before + np.concatenate([[0], ends[:-1]]), packed.cast(pa.binary())],
                    names=["doc_id", "part", "before", "ids"])
                before += len(ids)
    return tokens


def _counts(kind: str, size: int):
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind)
            total += np.bincount(ids, minlength=size)
        seen = np.flatnonzero(total)
        yield pa.record_batch([seen, total[seen]], names=["id", "n"])
    return counts


def _blocks(kind: str, counts):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not len(counts.value):
            return  # an empty corpus
        table = FrequencyTable(counts.value)
        part, first, doc_ids, texts, size = 0, 0, [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate(texts).astype("<u4")
            row = (part, first, len(ids), doc_ids, [len(t) for t in texts],
                   *encode_block(ids, table), zlib.crc32(ids))
            return pa.record_batch([[x] for x in row], schema=BLOCK_SCHEMA)

        for batch in batches:
            for doc_id, at, before, ids in zip(*(batch.column(c).to_pylist() for c in
                                                 ("doc_id", "part", "before")), batch.column("ids")):
                # A task may read pieces of several parts; a block never spans them.
                if texts and (size >= BLOCK_IDS or (at, before) != (part, first + size)):
                    yield block()
                    doc_ids, texts, size = [], [], 0
                if not texts:
                    part, first = at, before
                doc_ids.append(doc_id)
                texts.append(np.frombuffer(ids.as_buffer(), kind))
                size += len(texts[-1])
        if texts:
            yield block()
    return blocks


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 2) -> None:
    """Write the ids of every document below ``folder``: ``blocks`` and ``frequencies``.

    Texts are encoded whole, without special tokens; a null text is empty; ``end_id``
    closes each document. Documents lie in ascending doc_id order, a null doc_id first,
    repeated ids by their text's hash. Other columns are ignored. The plain ids are kept in
    the session's workspace between counting and coding them.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    size = max(Tokenizer(definition).model.get_vocab_size(), end_id + 1)
    kind = "<u2" if size <= 1 << 16 else "<u4"
    ordered = (docs.select("doc_id", "text", F.xxhash64("text").alias("_tie"))
               .repartitionByRange("doc_id", "_tie").sortWithinPartitions("doc_id", "_tie")
               .select("doc_id", "text", F.spark_partition_id().alias("part")))
    plain = fresh_folder(spark, "token-ids")
    (ordered.mapInArrow(_tokens(definition, end_id, kind), TOKENS)
     .write.option("compression", "zstd").parquet(plain))
    tokens = spark.read.parquet(plain)
    (tokens.select("ids").mapInArrow(_counts(kind, size), "id long, n long")
     .groupBy("id").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/frequencies"))
    counts = spark.sparkContext.broadcast(_read_counts(spark, folder))
    tokens.mapInArrow(_blocks(kind, counts), BLOCK).write.parquet(f"{folder}/blocks")


def _read_counts(spark: SparkSession, folder: str) -> np.ndarray:
    """The corpus counts by id; at most a row for each entry of the vocabulary."""
    rows = spark.read.parquet(f"{folder}/frequencies").toPandas().astype("int64")
    return np.bincount(rows["id"], rows["n"]).astype(np.int64)


def _documents(counts):
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not len(counts.value):
            return  # an empty corpus
        table = FrequencyTable(counts.value)
        for batch in batches:
            for block in batch.to_pylist():
                ids = decode_block(block["lanes"], block["words"], block["states"],
                                   block["n_ids"], table).astype("<u4")
                if zlib.crc32(ids) != block["checksum"]:
                    raise ValueError(f"a block of documents {block['doc_ids'][:3]} is damaged")
                ends = np.cumsum(block["lengths"])
                starts = ends - block["lengths"]
                yield pa.record_batch(
                    [block["doc_ids"], np.full(len(ends), block["part"], np.int32),
                     block["before"] + starts, ends - starts,
                     [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]],
                    schema=pa.schema([("doc_id", pa.int64()), ("part", pa.int32()),
                                      ("before", pa.int64()), ("n_tokens", pa.int64()),
                                      ("ids_crc32", pa.int64())]))
    return documents


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode all blocks below ``folder``: per document its doc_id, start (the ids of all
    documents before it), n_tokens and ids_crc32 (of its ids as little-endian 32 bits)."""
    ship_package(spark)
    counts = spark.sparkContext.broadcast(_read_counts(spark, folder))
    blocks = spark.read.parquet(f"{folder}/blocks")
    # A row per written partition; the window runs over those sums only.
    sums = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return (blocks.mapInArrow(_documents(counts), DOCUMENT)
            .join(bounded_broadcast(offsets), "part")
            .select("doc_id", (F.col("offset") + F.col("before")).alias("start"),
                    "n_tokens", "ids_crc32"))
