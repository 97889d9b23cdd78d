"""Suffix array and longest common prefix (LCP) array construction for a single shard of text."""

from __future__ import annotations

import numpy as np

from carestrata.llm.arrays import is_run_end, sliding_uint64, is_run_start

# Two ranks and a position fit in one 64-bit sort key.
_BITS = 21
MAX_SHARD_BYTES = (1 << _BITS) - 1
_INITIAL_PREFIX_LENGTH = 5
_COMPARE_BLOCK_BYTES = 32


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of the suffixes of `text` (bytes), in lexicographic order.

    Uses prefix doubling from Larsson and Sadakane, "Faster Suffix Sorting" (2007). Each pass doubles the
    sorted prefix length and re-sorts only the groups that are still tied.
    """
    size = len(text)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds at most {MAX_SHARD_BYTES} bytes, not {size}")
    slots = np.arange(size)
    prefixes = sliding_uint64(text)[:size].byteswap() >> 64 - 8 * _INITIAL_PREFIX_LENGTH
    lengths = np.minimum(size - slots, _INITIAL_PREFIX_LENGTH)
    keys = (prefixes << 3 | lengths.view(np.uint64)) << _BITS | slots.view(np.uint64)
    suffix_order = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int64)
    prefix_length = _INITIAL_PREFIX_LENGTH
    while len(keys):
        keys.sort()
        suffix_order[slots] = suffixes = (keys & MAX_SHARD_BYTES).view(np.int64)
        is_group_start = is_run_start(keys >> _BITS)
        ranks[suffixes] = np.maximum.accumulate(slots * is_group_start) + 1
        tied = np.flatnonzero(~(is_group_start & is_run_end(is_group_start)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = (
            ranks[suffixes] << _BITS | ranks[suffixes + prefix_length]
        ) << _BITS | suffixes
        prefix_length *= 2
    return suffix_order


def lcp_array(text: np.ndarray, suffix_order: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each suffix in `suffix_order` with its predecessor, capped at `limit` bytes.

    Kasai et al. (2001) scan in text order, since a suffix's LCP is at most one byte shorter than that of the
    suffix starting one byte earlier. This version vectorises the scan across many short blocks of the text.
    """
    size, chunks = len(text), sliding_uint64(text)
    predecessors = np.empty(size, np.int64)
    lengths = np.empty(size, np.int64)
    predecessors[suffix_order] = np.append(size, suffix_order)[:-1]
    lcp = np.zeros(size // _COMPARE_BLOCK_BYTES + 1, np.int64)
    for step in range(min(_COMPARE_BLOCK_BYTES, size)):
        starts = np.arange(step, size, _COMPARE_BLOCK_BYTES)
        prev_starts = predecessors[step::_COMPARE_BLOCK_BYTES].copy()
        max_lcp = np.minimum(size - np.maximum(starts, prev_starts), limit)
        lcp = np.maximum(lcp[: len(starts)] - 1, 0)
        active = np.flatnonzero(lcp < max_lcp)
        while len(active):
            active_lcp = lcp[active]
            diff_bits = (
                chunks[starts[active] + active_lcp]
                ^ chunks[prev_starts[active] + active_lcp]
            )
            lcp[active] = active_lcp + (
                np.bitwise_count(diff_bits - 1 & ~diff_bits) >> 3
            )
            active = active[(diff_bits == 0) & (active_lcp + 8 < max_lcp[active])]
        lengths[step::_COMPARE_BLOCK_BYTES] = lcp = np.minimum(lcp, max_lcp)
    return lengths[suffix_order]
