"""Texts cut where every tokenizer cuts them too, so that parts can be encoded one by one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CUT, ESCAPE = "\x1f", "\x1e"
# One space between letters, digits or punctuation: no token reaches across its left side.
BOUNDARY = r"([\pL\pN\pP]) ([\pL\pN\pP])"


def split_texts(texts: pa.Array, keep_space: bool) -> pa.ListArray:
    """Each text's parts; the space between two parts opens the second one or is dropped."""
    odd = pc.any(pc.match_substring_regex(texts, f"[{ESCAPE}{CUT}]")).as_py()
    if odd:  # texts with the cut mark itself
        texts = pc.replace_substring(texts, ESCAPE, ESCAPE + "0")
        texts = pc.replace_substring(texts, CUT, ESCAPE + "1")
    marked = pc.replace_substring_regex(texts, BOUNDARY, rf"\1{CUT}{' ' * keep_space}\2")
    split = pc.split_pattern(marked, CUT)
    if not odd:
        return split
    parts = pc.replace_substring(split.flatten(), ESCAPE + "1", CUT)
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
    return pa.ListArray.from_arrays(ends.astype(np.int32),
                                    pc.replace_substring(parts, ESCAPE + "0", ESCAPE))


def byte_slices(texts: pa.Array, most_bytes: int) -> Iterator[tuple[int, int]]:
    """(start, length) of runs of texts of about equal bytes; one long text may exceed them."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64))
    start = 0
    while start < len(texts):
        before = size[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(size, before + most_bytes, "right")))
        yield start, stop - start
        start = stop


class PartNumbers:
    """Numbers the different parts that a Python worker sees, over all of its batches.

    Once they hold more than ``most_bytes`` it forgets them, which costs time, not results.
    """

    def __init__(self, most_bytes: int = 16 << 20):
        self.most_bytes = most_bytes
        self.parts = pa.array([], pa.string())

    def full(self) -> bool:
        return self.parts.nbytes > self.most_bytes

    def forget(self) -> None:
        self.parts = pa.array([], pa.string())

    def number(self, parts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Each part's number, and the new parts, which got the next numbers in order."""
        coded = parts.dictionary_encode()
        place = pc.fill_null(pc.index_in(coded.dictionary, self.parts), -1).to_numpy().copy()
        new = np.flatnonzero(place < 0)
        place[new] = len(self.parts) + np.arange(len(new))
        fresh = coded.dictionary.take(pa.array(new))
        self.parts = pa.concat_arrays([self.parts, fresh])
        return place[coded.indices.to_numpy()], fresh
