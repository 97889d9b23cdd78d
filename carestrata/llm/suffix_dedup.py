"""Exact substring deduplication with suffix arrays: remove byte ranges that also occur earlier in the corpus.

Sharding documents arbitrarily would require comparing every pair of shards, so data is partitioned by content:

1. Each run of candidate duplicate windows (see `windows`) is extracted as a segment and keyed by its anchor, so
   equal windows share a key. Identical segments are deduplicated, keeping the earliest.
2. Segments with a hot key are split and rekeyed on more of their bytes, until no hot keys remain.
3. Segments are sorted by key and corpus position, then split into fixed-size shards. Each shard's suffix array
   and LCP array identify the first occurrence of each of its windows.
4. A key can span shard boundaries, so the sorted windows of adjacent shards are merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carestrata.llm.arrays import (
    HASH_MULTIPLIER,
    is_run_end,
    sliding_uint64,
    from_binary_array,
    sizes_to_offsets,
    is_run_start,
    offsets_to_row_indices,
    concat_ranges,
    to_binary_array,
)
from carestrata.llm.batches import split_batches
from carestrata.llm.corpus import KEY, KEY_SCHEMA, with_document_key, stored
from carestrata.llm.suffix_array import lcp_array, suffix_array
from carestrata.llm.windows import (
    MAX_WINDOW,
    SPANS_TYPE,
    Runs,
    colliding_runs,
    flatten_spans,
    merge_periodic_runs,
    pack_runs,
    repeated_spans,
    span_lists,
    candidate_runs,
    unpack_runs,
    winnow,
)
from carestrata.operators.relational import aggregate, project, union_all

_SEGMENT_SCHEMA = f"{KEY_SCHEMA}, start long, lead long, text binary"
_SEGMENTS_PER_BATCH = 10_000
# Maximum windows per segment after each round of splitting. Distinct single-window segments cannot share a key.
_SPLIT_WIDTHS = (16, 4, 1)


def remove_repeated_bytes(
    docs: DataFrame, window: int = 100, shard_bytes: int = 1 << 18, crowd: int = 1024
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that also starts earlier in the corpus.

    Duplicates are detected on the original input, may overlap their earlier occurrence, and never span documents.
    Texts shorter than the window are unchanged. A key with more than `crowd` segments is treated as a hot key;
    neither `crowd` nor `shard_bytes` affects the result.

    Returns, for each row: doc_id, n_bytes, the removed `spans` (byte offsets, end exclusive), and the `kept`
    bytes. These may not be valid UTF-8, since a duplicate can end inside a multi-byte character.
    """
    if not 8 <= window <= MAX_WINDOW:
        raise ValueError(f"The window must have 8 to {MAX_WINDOW} bytes, not {window}")
    gram = 8 * max(1, min(4, window // 24))
    collisions = colliding_runs(
        with_document_key(docs), partial(_byte_runs, gram, window)
    )
    segments = (
        with_document_key(docs)
        .join(collisions, KEY)
        .mapInArrow(partial(_segment_rows, window), _SEGMENT_SCHEMA)
    )
    segments = _split_hot_keys(
        project(segments, "*", key=f"xxhash64(substring(text, lead + 1, {gram}))"),
        window,
        crowd,
    )
    sorted_segments = segments.repartition("key").sortWithinPartitions(
        "key", *KEY, "start"
    )
    first_runs = sorted_segments.mapInArrow(
        partial(_first_occurrences, window, shard_bytes), f"{KEY_SCHEMA}, run long"
    )
    docs_with_spans = with_document_key(docs, "bigint(doc_id) AS doc_id").join(
        repeated_spans(collisions, first_runs, window), KEY, "left"
    )
    return docs_with_spans.drop(*KEY).mapInArrow(
        _remove_span_bytes,
        f"doc_id long, n_bytes long, spans {SPANS_TYPE}, kept binary",
    )


def _split_hot_keys(segments: DataFrame, window: int, crowd: int) -> DataFrame:
    """Deduplicate segments, then reduce skew by splitting and rekeying wherever more than `crowd` share a key."""
    balanced_parts = []
    segments = _deduplicate_segments(segments)
    for width in (width for width in _SPLIT_WIDTHS if width < window):
        hot_keys = stored(
            segments.groupBy("key").count().filter(f"count > {crowd}").select("key"),
            "crowded-keys",
        )
        if hot_keys.isEmpty():
            break
        balanced_parts.append(segments.join(hot_keys, "key", "left_anti"))
        segments = _deduplicate_segments(
            _split_segments(segments.join(hot_keys, "key", "left_semi"), window, width)
        )
    return union_all([*balanced_parts, segments])


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    deduplicated = aggregate(
        segments, "key", "lead", "text", place="min(struct(doc, version, start))"
    )
    return stored(deduplicated.select("key", "lead", "text", "place.*"), "segments")


def _split_segments(segments: DataFrame, window: int, width: int) -> DataFrame:
    """Split segments into bands of `width` windows by anchor offset (`lead`), keyed on the bytes each band shares."""
    last_lead = f"lead - length(text) + {window}"
    bands = project(
        segments,
        "*",
        band=f"explode(sequence(({last_lead}) div {width}, lead div {width}))",
    )
    min_lead = f"band * {width}"
    max_lead = f"least(lead, band * {width} + {width - 1})"
    return project(
        bands,
        *KEY,
        start=f"start + lead - {max_lead}",
        lead=max_lead,
        text=f"substring(text, lead - {max_lead} + 1, {window} + {max_lead} - greatest({last_lead}, {min_lead}))",
        key=f"xxhash64(band, substring(text, lead - {min_lead} + 1, {window - width + 1}))",
    )


def _byte_runs(gram: int, window: int, texts: pa.Array) -> Runs:
    offsets, data = from_binary_array(texts)
    chunks = sliding_uint64(data)

    def hash_grams(start: int, stop: int) -> np.ndarray:
        chunk_hashes = chunks[start : stop + gram - 8] * HASH_MULTIPLIER
        chunk_hashes ^= chunk_hashes >> 32
        hashes = chunk_hashes[: stop - start].copy()
        for chunk_offset in range(8, gram, 8):
            hashes *= HASH_MULTIPLIER
            hashes += chunk_hashes[chunk_offset : chunk_offset + stop - start]
        return hashes

    return merge_periodic_runs(
        winnow(hash_grams, offsets, gram, window), data, offsets, window
    )


def _segment_rows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        offsets, data = from_binary_array(batch["text"])
        all_row_indices, all_runs = candidate_runs(batch["runs"])
        split_points = range(_SEGMENTS_PER_BATCH, len(all_runs), _SEGMENTS_PER_BATCH)
        for row_indices, runs in zip(
            np.split(all_row_indices, split_points), np.split(all_runs, split_points)
        ):
            starts, counts, leads = unpack_runs(runs)
            sizes = counts + window - 1
            texts = to_binary_array(
                sizes_to_offsets(sizes),
                data[concat_ranges(offsets[row_indices] + starts, sizes)],
            )
            keys = batch.select(KEY).take(row_indices)
            yield pa.record_batch(
                [*keys.columns, starts, leads, texts], [*KEY, "start", "lead", "text"]
            )


def _first_occurrences(
    window: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of first-occurrence windows. Input segments must be sorted by key and corpus position."""
    carryover_key = None
    seen = np.empty(0, f"S{window}")
    for shard in split_batches(batches, shard_bytes):
        keys = shard["key"].to_numpy()
        is_start = is_run_start(keys)
        # Windows within a segment are all distinct, so a segment with a unique key can skip suffix sorting.
        is_singleton = (
            is_start
            & is_run_end(is_start)
            & (keys != carryover_key)
            & (keys != keys[-1])
        )
        sizes = np.diff(from_binary_array(shard["text"])[0])
        yield _build_runs_batch(
            shard, np.flatnonzero(is_singleton), 0, sizes[is_singleton] - window + 1
        )

        shard = shard.filter(~is_singleton)
        keys = keys[~is_singleton]
        offsets, text = from_binary_array(shard["text"])
        row_indices = offsets_to_row_indices(offsets)
        first_positions = _distinct_windows(text, offsets[1:][row_indices], window)
        windows = np.ndarray(len(text) - window + 1, seen.dtype, text, strides=(1,))

        carryover_indices = np.flatnonzero(
            keys[row_indices[first_positions]] == carryover_key
        )
        probe_windows = windows[first_positions[carryover_indices]]
        insertion_points = np.searchsorted(seen, probe_windows)
        is_new = seen[np.minimum(insertion_points, len(seen) - 1)] != probe_windows
        if keys[-1] == carryover_key:
            seen = np.insert(seen, insertion_points[is_new], probe_windows[is_new])
        else:
            carryover_key = keys[-1]
            seen = windows[
                first_positions[keys[row_indices[first_positions]] == keys[-1]]
            ]

        new_positions = np.sort(np.delete(first_positions, carryover_indices[~is_new]))
        is_start = is_run_start(new_positions - np.arange(len(new_positions)))
        starts = new_positions[is_start]
        last_positions = new_positions[is_run_end(is_start)]
        yield _build_runs_batch(
            shard,
            row_indices[starts],
            starts - offsets[row_indices[starts]],
            last_positions - starts + 1,
        )


def _distinct_windows(
    text: np.ndarray, segment_ends: np.ndarray, window: int
) -> np.ndarray:
    """Return the first offset of each distinct window that fits inside a segment, in lexicographic window order."""
    suffix_order = suffix_array(text)
    group_ids = np.cumsum(lcp_array(text, suffix_order, window) < window)
    in_bounds = np.flatnonzero(suffix_order + window <= segment_ends[suffix_order])
    return np.minimum.reduceat(
        suffix_order[in_bounds], np.flatnonzero(is_run_start(group_ids[in_bounds]))
    )


def _build_runs_batch(
    shard: pa.RecordBatch,
    row_indices: np.ndarray,
    run_offsets: np.ndarray | int,
    counts: np.ndarray,
) -> pa.RecordBatch:
    runs = pack_runs(shard["start"].to_numpy()[row_indices] + run_offsets, counts)
    return shard.select(KEY).take(row_indices).append_column("run", pa.array(runs))


def _remove_span_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        offsets, data = from_binary_array(batch["text"])
        row_indices, starts, ends = flatten_spans(batch["spans"])
        boundaries = (offsets[row_indices] + np.stack((starts, ends))).T.ravel()
        keep_mask = np.repeat(
            np.arange(len(boundaries) + 1) % 2 == 0,
            np.diff(boundaries, prepend=0, append=len(data)),
        )
        cumulative_removed = sizes_to_offsets(ends - starts)[
            np.searchsorted(row_indices, np.arange(len(offsets)))
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": span_lists(len(batch), row_indices, starts, ends),
                "kept": to_binary_array(offsets - cumulative_removed, data[keep_mask]),
            }
        )
