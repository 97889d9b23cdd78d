"""Filter a corpus's byte or word windows down to duplicate candidates using winnowing.

A window's anchor is its n-gram with the minimum hash (its MinHash). Identical windows have the same anchor at
the same offset, so a window whose anchor is unique in the corpus is also unique. Adjacent windows usually
share an anchor, so one row represents a whole run of them (Schleimer et al., "Winnowing", 2003). The filter
has no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carestrata.llm.arrays import (
    is_run_end,
    from_list_array,
    mix64,
    is_run_start,
    offsets_to_row_indices,
    to_list_array,
    find_true_runs,
)
from carestrata.llm.batches import split_batches
from carestrata.llm.corpus import KEY, KEY_SCHEMA, stored
from carestrata.operators.relational import aggregate

SPANS_TYPE = "array<struct<start: long, end: long>>"
MAX_WINDOW = (1 << 12) - 1
# Sentinel `lead` value for a run whose windows are already known to be duplicates.
_PERIODIC_MARKER = MAX_WINDOW
_MIN_PERIODIC_RUNS = 8
# Number of windows scanned per block, sized to fit in the CPU cache.
_BLOCK_SIZE = 1 << 15
_BLOCK_OFFSET_MASK = (1 << 16) - 1
_REMEMBERED_ANCHORS = 1 << 20


class Runs(NamedTuple):
    """Runs of consecutive windows that share an anchor."""

    text: np.ndarray
    start: np.ndarray  # offset of the first window within its text
    count: np.ndarray
    lead: np.ndarray  # offset of the anchor from the start of the first window
    anchor: np.ndarray  # anchor hash


def pack_runs(
    start: np.ndarray, count: np.ndarray | int, lead: np.ndarray | int = 0
) -> np.ndarray:
    """Bit-pack each run into one integer. Packed values sort by start offset."""
    return start << 24 | count << 12 | lead


def unpack_runs(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return runs >> 24, runs >> 12 & MAX_WINDOW, runs & MAX_WINDOW


def winnow(
    gram_hashes: Callable[[int, int], np.ndarray],
    offsets: np.ndarray,
    gram: int,
    window: int,
) -> Runs:
    """Compute the runs of concatenated texts delimited by `offsets`.

    ``gram_hashes(start, stop)`` hashes the n-grams that start in that range. Ties go to the leftmost n-gram.
    """
    grams_per_window = window - gram + 1
    num_windows = int(offsets[-1]) - window + 1
    if num_windows <= 0:
        return Runs(*[np.empty(0, np.int64)] * 5)
    block_results = []
    for block_start in range(0, num_windows, _BLOCK_SIZE):
        hashes = gram_hashes(
            block_start,
            min(block_start + _BLOCK_SIZE, num_windows) + grams_per_window - 1,
        ).view(np.int64)
        minima = hashes & ~_BLOCK_OFFSET_MASK | np.arange(len(hashes))
        covered = 1
        while covered < grams_per_window:
            step = min(covered, grams_per_window - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        change_points = np.flatnonzero(is_run_start(minima))
        anchor_offsets = minima[change_points] & _BLOCK_OFFSET_MASK
        block_results.append(
            (
                block_start + change_points,
                block_start + anchor_offsets,
                hashes[anchor_offsets],
            )
        )
    change_points, anchor_offsets, anchors = map(np.concatenate, zip(*block_results))

    starts = np.union1d(
        change_points[is_run_start(anchor_offsets)], offsets[offsets < num_windows]
    )
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    counts = (
        np.minimum(
            np.append(starts[1:], num_windows), offsets[text_indices + 1] - window + 1
        )
        - starts
    )
    starts = starts[counts > 0]
    text_indices = text_indices[counts > 0]
    counts = counts[counts > 0]
    anchor_idx = np.searchsorted(change_points, starts, "right") - 1
    return Runs(
        text_indices,
        starts - offsets[text_indices],
        counts,
        anchor_offsets[anchor_idx] - starts,
        anchors[anchor_idx],
    )


def merge_periodic_runs(
    runs: Runs, tokens: np.ndarray, offsets: np.ndarray, window: int
) -> Runs:
    """Merge runs that repeat the previous run. Periodic text like "aaaa" would otherwise have one run per token."""
    matches_previous = (
        (np.diff(runs.text) == 0)
        & (np.diff(runs.anchor) == 0)
        & (np.diff(runs.count) == 0)
    )
    first_indices, last_indices = find_true_runs(matches_previous)
    is_long = last_indices - first_indices >= _MIN_PERIODIC_RUNS
    keep_mask = np.ones(len(runs.text), bool)
    merged = []
    for first, last in zip(first_indices[is_long], last_indices[is_long]):
        text_idx, period = runs.text[last], runs.count[last]
        segment = tokens[offsets[text_idx] :][
            runs.start[first] : runs.start[last] + period + window - 1
        ]
        if np.array_equal(segment[period:], segment[:-period]):
            keep_mask[first + 1 : last + 1] = False
            end = runs.start[last] + period
            starts = range(runs.start[first + 1], end, MAX_WINDOW)
            merged += [
                (
                    text_idx,
                    start,
                    min(end - start, MAX_WINDOW),
                    _PERIODIC_MARKER,
                    runs.anchor[last],
                )
                for start in starts
            ]
    return (
        Runs(*np.hstack((np.stack(runs)[:, keep_mask], np.transpose(merged))))
        if merged
        else runs
    )


def candidate_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and packed runs in a `colliding_runs` column, excluding known duplicates."""
    offsets, runs = from_list_array(column)
    is_candidate = unpack_runs(runs)[2] != _PERIODIC_MARKER
    return offsets_to_row_indices(offsets)[is_candidate], runs[is_candidate]


def colliding_runs(texts: DataFrame, runs_of: Callable[[pa.Array], Runs]) -> DataFrame:
    """Collect, per text key, the `runs` that share an anchor with another run. Texts with none are omitted."""
    runs_df = texts.mapInArrow(
        partial(run_rows, runs_of),
        f"{KEY_SCHEMA}, anchor long, run long, collides boolean",
    )
    flagged_df = runs_df.selectExpr(
        *KEY, "run", "collides OR count(*) OVER (PARTITION BY anchor) > 1 AS collides"
    )
    return stored(
        aggregate(flagged_df.filter("collides"), *KEY, runs="collect_set(run)"),
        "colliding-runs",
    )


class _RecentHashCache:
    """A fixed-size, direct-mapped hash cache. Lookups may give false negatives, but never false positives."""

    def __init__(self):
        self._slots = np.arange(_REMEMBERED_ANCHORS) + 1

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        return self._slots[hashes & _REMEMBERED_ANCHORS - 1] == hashes

    def add(self, hashes: np.ndarray) -> None:
        self._slots[hashes & _REMEMBERED_ANCHORS - 1] = hashes


def run_rows(
    runs_of: Callable[[pa.Array], Runs], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each `run` in a task's texts, with a task-local `collides` flag and an `anchor` shuffle key.

    Two runs are enough to detect a collision, so each task emits about two per anchor. The rest get salted keys,
    which prevents skew however frequent an anchor is.
    """
    emitted_once = _RecentHashCache()
    emitted_twice = _RecentHashCache()
    for batch in split_batches(batches):
        runs = runs_of(batch["text"])
        keys = batch.select(KEY).take(runs.text)
        packed = pack_runs(runs.start, runs.count, runs.lead)
        order = np.argsort(runs.anchor)
        is_group_start = is_run_start(runs.anchor[order])
        first_indices = order[is_group_start]
        unique_anchors = runs.anchor[first_indices]
        was_emitted = emitted_once.holds(unique_anchors)
        is_known_collision = emitted_twice.holds(unique_anchors)
        emitted_once.add(unique_anchors[~is_known_collision])
        emitted_twice.add(unique_anchors[was_emitted])

        collides = np.empty(len(order), bool)
        collides[order] = ~(is_group_start & is_run_end(is_group_start))
        collides[first_indices] |= was_emitted | is_known_collision
        shuffle_keys = mix64(
            (keys["version"].to_numpy() + packed).view(np.uint64)
        ).view(np.int64)
        shuffle_keys[first_indices[~is_known_collision]] = unique_anchors[
            ~is_known_collision
        ]
        yield pa.record_batch(
            [*keys.columns, shuffle_keys, packed, collides],
            [*KEY, "anchor", "run", "collides"],
        )


def repeated_spans(collisions: DataFrame, firsts: DataFrame, window: int) -> DataFrame:
    """Return the maximal `spans` covered by previously seen windows, for each document that has any.

    These are the windows in `collisions` minus those in `firsts`, which has one row per `run` of first occurrences.
    """
    joined_df = collisions.join(
        aggregate(firsts, *KEY, firsts="collect_list(run)"), KEY, "left"
    )
    runs_df = joined_df.selectExpr(
        *KEY, "concat(runs, coalesce(firsts, array())) AS runs"
    )
    spans_df = runs_df.mapInArrow(
        partial(_span_rows, window), f"{KEY_SCHEMA}, spans {SPANS_TYPE}"
    )
    return stored(spans_df.filter("size(spans) > 0"), "repeated-spans")


def _span_rows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build duplicate spans from boundaries with odd counts. First occurrences are listed twice and cancel out."""
    for batch in batches:
        offsets, runs = from_list_array(batch["runs"])
        starts, counts, _ = unpack_runs(runs)
        starts = starts + (offsets_to_row_indices(offsets) << 32)
        boundaries, occurrences = np.unique(
            np.concatenate((starts, starts + counts)), return_counts=True
        )
        boundaries = boundaries[occurrences % 2 == 1]
        starts, ends = merge_spans(boundaries[0::2], boundaries[1::2] + window - 1)
        spans = span_lists(
            len(batch), starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF
        )
        yield batch.select(KEY).append_column("spans", spans)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    return starts[is_span_start], ends[is_run_end(is_span_start)]


def span_lists(
    rows: int, owners: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Build a `SPANS_TYPE` column from spans sorted by their row indices, `owners`."""
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return to_list_array(np.searchsorted(owners, np.arange(rows + 1)), spans)


def flatten_spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a `SPANS_TYPE` column into row indices, starts and ends."""
    row_indices = np.repeat(
        np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy()
    )
    return row_indices, *(field.to_numpy() for field in column.flatten().flatten())
