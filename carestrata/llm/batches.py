"""Utilities for passing rows to Python workers in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from carestrata.llm.arrays import sizes_to_offsets, is_run_start
from carestrata.llm.corpus import VALID_TEXT

# Intermediate arrays use tens of bytes per byte of input text, so this limit bounds task memory.
SLICE_BYTES = 1 << 20


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield contiguous slices of `texts` of at most `max_bytes`. An oversized text gets its own slice."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most `max_bytes` of `text`, or a single oversized row."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]


def rebatch_by_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches into tables that never split a block. The input must be sorted by `block`."""
    buffered = []
    for batch in batches:
        last_block_start = np.flatnonzero(is_run_start(batch["block"].to_numpy()))[-1]
        if last_block_start:
            yield pa.Table.from_batches([*buffered, batch[:last_block_start]])
            buffered = []
        buffered.append(batch[last_block_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF, one size-bounded slice at a time."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_by_bytes(texts)]
        )

    return arrow_udf(apply_in_slices, return_type)(expr(VALID_TEXT))
