"""Chat formatting: a role automaton and a declarative template give text segments.

Each turn becomes three segments: its opening mark, its text, its closing mark. A segment
says whether a model is trained on it (``loss``). Control strings inside a text or role
are escaped by one backslash, ``<|`` as ``<\\|``, ``<\\|`` as ``<\\\\|`` and so on, so a formatted
text holds no mark but the template's own, and unescaping gives the original back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.session import ship_package


@dataclass(frozen=True)
class Template:
    """How turns are written, which roles are learned, and which role may follow which."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str | None, frozenset[str]] = field(default_factory=lambda: {
        None: frozenset({"system", "user"}),
        "system": frozenset({"user"}),
        "user": frozenset({"assistant"}),
        "assistant": frozenset({"user"}),
    })


CHAT = Template()
SEGMENTS = "conv_id long, position long, part string, text string, loss boolean, in_order boolean"
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
           "loss_sha256 string, formatted_chars long, in_order boolean")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _by_conversation(rows: DataFrame, *order: str | Column) -> DataFrame:
    """Whole conversations in order, streamed: no conversation is held in memory."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def _segments(template: Template):
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, position, in_order = object(), None, 0, True
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["conv_id"] != current:
                    current, state, position, in_order = row["conv_id"], None, 0, True
                role = row["role"]
                in_order = in_order and role in template.follows.get(state, ())
                state = role
                for part, text in (
                        ("open", template.before_role + row["safe_role"] + template.after_role),
                        ("text", row["safe_text"]), ("close", template.after_text)):
                    out.append((current, position, part, text,
                                part == "text" and role in template.learned, in_order))
                    position += 1
            yield pa.record_batch(list(map(list, zip(*out))), schema=_schema(SEGMENTS))
    return segments


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    return pa.schema([(name, kinds[kind]) for name, kind in
                      (part.split() for part in ddl.split(","))])


def format_chat(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """Segments of every conversation in ``turns`` (conv_id, turn, role, text).

    Columns: conv_id, position (from 0), part (open, text or close), text, loss, and
    in_order, false from the first turn whose role may not follow the one before; such
    conversations are marked, not dropped. Turns with equal numbers go by role, then text,
    turns without a number come last; repeated rows are turns of their own; a null text or role counts as empty. A null
    conv_id is a conversation too, and an empty table gives no segments.
    """
    ship_package(turns.sparkSession)
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    safe = (_by_conversation(rows, F.asc_nulls_last("turn"), "role", "text")
            .select("conv_id", "role", escape(F.col("role")).alias("safe_role"),
                    escape(F.col("text")).alias("safe_text")))
    return safe.mapInArrow(_segments(template), SEGMENTS)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, started = None, False

    def row() -> pa.RecordBatch:
        return pa.record_batch(
            [[x] for x in (current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(),
                           chars, in_order)], schema=_schema(DIGESTS))

    for batch in batches:
        for part in batch.to_pylist():
            if not started or part["conv_id"] != current:
                if started:
                    yield row()
                current, started, in_order = part["conv_id"], True, True
                n_turns = loss_chars = chars = 0
                turns, loss = hashlib.sha256(), hashlib.sha256()
            chars += part["chars"]
            in_order = in_order and part["in_order"]
            if part["part"] != "close":
                turns.update((part["plain"] + "\n").encode())
                n_turns += part["part"] == "open"
            if part["loss"]:
                loss_chars += len(part["plain"])
                loss.update(part["plain"].encode())
    if started:
        yield row()


def read_chat(segments: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per conversation, read back from its segments.

    n_turns; turns_sha256 of role, line feed, text, line feed for each turn; loss_chars and
    loss_sha256 of all text under the loss mask, unescaped; formatted_chars, the length of
    the formatted conversation; in_order, whether every role was allowed where it stood.
    """
    ship_package(segments.sparkSession)
    opening = (F.col("part") == "open")
    role = F.expr(f"substring(text, {len(template.before_role) + 1}, length(text) - "
                  f"{len(template.before_role) + len(template.after_role)})")
    parts = _by_conversation(segments, "position").select(
        "conv_id", "part", "loss", "in_order", F.length("text").alias("chars"),
        unescape(F.when(opening, role).otherwise(F.col("text"))).alias("plain"))
    return parts.mapInArrow(_digests, DIGESTS)


def formatted_conversations(turns: DataFrame, folder: str) -> DataFrame:
    """Write the segments of all conversations to ``folder`` and read their digests back."""
    format_chat(turns).write.parquet(folder)
    return read_chat(turns.sparkSession.read.parquet(folder))
