"""Test the batch helpers against plain Python reference implementations."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from carestrata.llm.arrays import hash_spans, sizes_to_offsets
from carestrata.llm.batches import slice_by_bytes
from carestrata.llm.text import Words, shingle_sets
from carestrata.llm.windows import merge_periodic_runs, winnow
from tests.llm.samples import get_shingles, tokenize

property_test_settings = settings(deadline=None, database=None, derandomize=True)


@property_test_settings
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"a", b"a" * 8, b"b" * 8]), max_size=4).map(
            b"".join
        )
    )
)
def test_span_hashes_match_iff_spans_are_equal(spans):
    offsets = sizes_to_offsets(list(map(len, spans)))
    hashes = hash_spans(
        np.frombuffer(b"".join(spans), np.uint8), offsets[:-1], offsets[1:]
    )
    assert len(set(hashes)) == len(set(spans)) == len(set(zip(hashes, spans)))


@property_test_settings
@given(st.lists(st.text("aAéÉ@[ \n\x0b\x08\x0e ", max_size=40), min_size=1))
def test_hashed_shingle_overlap_matches_reference(texts):
    words = Words(pa.array(["ignored", *texts])[1:])
    offsets, hashes = shingle_sets(
        words.hashes(), words.bounds[:-1], words.bounds[1:], 5
    )
    actual = [set(hashes[start:end]) for start, end in pairwise(offsets)]
    expected = [get_shingles(tokenize(text)) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_slice_by_bytes_isolates_oversized_text():
    assert list(slice_by_bytes(pa.array(["ab", "", "c", "long text", "d"]), 3)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]


def test_winnow_covers_each_window_once_with_leftmost_minimum_hash():
    hashes = np.random.default_rng(0).integers(1, 30, 70_000) << 20
    bounds = np.array([0, 0, 5, 40_000, 40_011, 40_023, 70_000])
    runs = winnow(lambda start, stop: hashes[start:stop], bounds, gram=3, window=12)
    actual = [
        (bounds[text_idx] + start + step, bounds[text_idx] + start + min_offset)
        for text_idx, start, count, min_offset, _ in zip(*runs)
        for step in range(count)
    ]
    starts = [
        start for low, high in pairwise(bounds) for start in range(low, high - 11)
    ]
    assert actual == [
        (start, start + hashes[start : start + 10].argmin()) for start in starts
    ]


def test_periodic_runs_are_merged_only_when_text_repeats():
    hashes = np.tile([1, 2, 3], 100_000) << 20
    bounds = np.array([0, 300_000])
    runs = winnow(lambda start, stop: hashes[start:stop], bounds, gram=1, window=12)
    merged = merge_periodic_runs(runs, hashes, bounds, 12)
    assert len(merged.count) < 100 and merged.count.sum() == runs.count.sum()
    assert merge_periodic_runs(runs, np.arange(300_000), bounds, 12) is runs
