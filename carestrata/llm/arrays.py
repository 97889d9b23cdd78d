"""NumPy helpers for ragged arrays, stored as a flat array of values plus row `offsets`."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def row_sums(offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for empty rows."""
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    non_empty_sums = np.add.reduceat(values, offsets[non_empty_rows])
    sums = np.zeros(len(offsets) - 1, non_empty_sums.dtype)
    sums[non_empty_rows] = non_empty_sums
    return sums


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    start_mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=start_mask[1:])
    return start_mask


def is_run_end(start_mask: np.ndarray) -> np.ndarray:
    """Return a mask marking the last element of each run, given the mask of run starts."""
    return np.roll(start_mask, -1)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values in `mask`."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2].copy(), boundaries[1::2].copy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at each byte offset of `data`, including the end offset."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate((data, np.zeros(8, np.uint8))),
        strides=(1,),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``."""
    starts, lengths = starts * data.itemsize, (ends - starts) * data.itemsize
    chunks = sliding_uint64(data.view(np.uint8))
    hashes = (
        mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * HASH_MULTIPLIER
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, tail_counts)
    byte_offsets = 8 * concat_ranges(1, tail_counts)
    tail_chunks = (
        chunks[starts[span_ids] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
    )
    hashes[long_spans] += row_sums(
        sizes_to_offsets(tail_counts),
        mix64(tail_chunks + byte_offsets.view(np.uint64) * HASH_MULTIPLIER),
    )
    return mix64(hashes)


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute a hash for each sliding window of `length` consecutive `hashes`."""

    def polynomial_hash(length: int) -> np.ndarray:
        if length == 1:
            return hashes
        if length % 2:
            return (
                polynomial_hash(length - 1)[:-1] * HASH_MULTIPLIER
                + hashes[length - 1 :]
            )
        half = length // 2
        half_hashes = polynomial_hash(half)
        return (
            half_hashes[:-half] * pow(HASH_MULTIPLIER, half, 1 << 64)
            + half_hashes[half:]
        )

    return mix64(polynomial_hash(length))


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of a numeric Arrow list column. Null lists are treated as empty."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return (
        sizes_to_offsets(list_array.value_lengths().fill_null(0).to_numpy()),
        list_array.flatten().to_numpy(),
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def from_binary_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and a zero-copy byte view of an Arrow binary column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        offsets - offsets[0],
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
