"""Ids of texts put together from the ids of their words, each different word coded once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class WordIds:
    """Remembers words and their ids in flat arrays, for all batches of a Python worker.

    ``learn`` codes an array of new words. It returns the order in which it took them, and
    in that order arrays that hold all their ids, and arrays that hold each word's count.
    Beyond ``most_words`` words it starts afresh, which costs time but changes no ids.
    """

    def __init__(self, learn: Callable[[pa.Array], tuple[np.ndarray, list, list]],
                 most_words: int = 1_000_000):
        self.learn, self.most_words = learn, most_words
        self.forget()

    def forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids = np.empty(0, dtype=np.int32)
        self.lengths = np.empty(0, dtype=np.int64)

    def encode(self, split: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, given as lists of words, and where each text ends."""
        if len(self.words) > self.most_words:
            self.forget()
        coded = split.flatten().dictionary_encode()
        known = len(self.words)
        place = pc.fill_null(pc.index_in(coded.dictionary, self.words), -1).to_numpy().copy()
        new = np.flatnonzero(place < 0)
        if len(new):
            words = coded.dictionary.take(pa.array(new))
            order, ids, lengths = self.learn(words)
            self.words = pa.concat_arrays([self.words, words.take(pa.array(order))])
            self.ids = np.concatenate([self.ids, *ids]).astype(np.int32)
            self.lengths = np.concatenate([self.lengths, *lengths]).astype(np.int64)
            place[new[order]] = known + np.arange(len(new))
        place = place[coded.indices.to_numpy()]
        lengths = self.lengths[place]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        starts = (np.cumsum(self.lengths) - self.lengths)[place]
        ids = self.ids[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
        return ids, ends[np.cumsum(pc.list_value_length(split).to_numpy())]
