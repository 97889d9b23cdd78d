"""Words, characters and shingles of a whole batch of texts at once, inside a task."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa

from carestrata.llm.arrays import (
    from_binary_array,
    hash_ngrams,
    hash_spans,
    sizes_to_offsets,
    is_run_start,
    concat_ranges,
    row_sums,
    find_true_runs,
)

NEWLINE = ord("\n")


class Words:
    """The words of several texts, given as bytes.

    Word `i` is ``data[starts[i]:ends[i]]``. Text `t` begins at ``offsets[t]`` and has the words from
    ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        offsets, data = from_binary_array(texts)
        # A line end after each text keeps words and lines from running into the next.
        self.data = np.insert(data, offsets[1:], NEWLINE)
        self.offsets = offsets + np.arange(len(offsets))
        self.starts, self.ends = find_true_runs(~is_white_space(self.data))
        self.bounds = np.searchsorted(self.starts, self.offsets)

    def hashes(self) -> np.ndarray:
        """A hash of each word, with A-Z read as a-z."""
        is_capital = self.data - ord("A") < 26
        return hash_spans(
            self.data + is_capital.view(np.uint8) * 32, self.starts, self.ends
        )


def is_white_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))


def shingle_sets(
    words: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and sorted hashes of the distinct `width`-word shingles in each range of `words`.

    A range of fewer words is one shingle, and an empty range has none.
    """
    lengths = ends - starts
    sizes = np.maximum(lengths - width + 1, lengths > 0)
    offsets = sizes_to_offsets(sizes)
    shingles = hash_ngrams(np.concatenate((words, np.zeros(width, np.uint64))), width)[
        concat_ranges(starts, sizes)
    ]
    short = np.flatnonzero((lengths > 0) & (lengths < width))
    shingles[offsets[short]] = hash_spans(words, starts[short], ends[short])
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct = is_run_start(shingles)
    distinct[offsets[:-1][sizes > 0]] = True
    return sizes_to_offsets(row_sums(offsets, distinct)), shingles[distinct]


class Characters:
    """The code points of several texts, with a line end before and after each. Text `t` begins at ``offsets[t]``."""

    def __init__(self, texts: list[str]):
        self.offsets = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        self._points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        self._alphabet = np.flatnonzero(np.bincount(self._points))

    def translate(self, function: Callable[[str], int], dtype: type) -> np.ndarray:
        """`function` of every character, called only once for each different one."""
        table = np.zeros(self._alphabet[-1] + 1, dtype)
        table[self._alphabet] = [
            function(chr(point)) for point in self._alphabet.tolist()
        ]
        return table.take(self._points)
