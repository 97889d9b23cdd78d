"""Batch tokenization with a per-task cache that avoids re-encoding repeated words."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from carestrata.llm.arrays import from_binary_array, sizes_to_offsets, to_binary_array
from carestrata.llm.text import is_white_space

ID_TYPE = np.dtype("<u4")
# About 100 MB of cached words.
_MAX_CACHE_SIZE = 600_000
_WORDS_PER_CALL = 256
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_MAY_PRECEDE_WIDE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


class Encoder:
    """A caching encoder whose ids exactly match `tokenizers` on each full text, without adding special tokens."""

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered: dict[str, bytes] = {}
        self._token_bytes = (
            _token_bytes(self._tokenizer) if _splits_at_words(self._tokenizer) else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and token ids for `texts`, which must be non-null and valid UTF-8."""
        if self._token_bytes is None:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
            return sizes_to_offsets(list(map(len, ids))), np.concatenate(ids)

        offsets, data = from_binary_array(texts)
        boundaries = _word_boundaries(offsets, data)
        words = to_binary_array(boundaries, data).dictionary_encode()
        distinct_words = words.dictionary.cast(pa.string()).to_pylist()
        if len(self._remembered) > _MAX_CACHE_SIZE:
            self._remembered.clear()
        self._remember(
            [word for word in distinct_words if word not in self._remembered]
        )
        encodings = pa.array(
            map(self._remembered.get, distinct_words),
            pa.large_binary(),
            size=len(distinct_words),
        )
        id_offsets, ids = from_binary_array(encodings.take(words.indices))
        return id_offsets[
            np.searchsorted(boundaries, offsets)
        ] // ID_TYPE.itemsize, ids.view(ID_TYPE)

    def _remember(self, words: list[str]) -> None:
        word_batches = [
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        ]
        encodings = self._tokenizer.encode_batch_fast(
            word_batches, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(
            [token_id for encoding in encodings for token_id in encoding.ids], ID_TYPE
        )
        # Every byte belongs to exactly one token, so word boundaries can be recovered from token lengths.
        ends = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]),
            from_binary_array(pa.array(words, pa.string()))[0],
        )
        self._remembered.update(
            zip(words, to_binary_array(ends * ID_TYPE.itemsize, ids).to_pylist())
        )


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    """Return whether this is a plain byte-level tokenizer whose tokens never cross `_word_boundaries`."""
    pre_tokenizer = tokenizer.pre_tokenizer
    if tokenizer.normalizer is not None or not isinstance(
        pre_tokenizer, pre_tokenizers.ByteLevel
    ):
        return False
    for token in tokenizer.get_added_tokens_decoder().values():
        content = np.frombuffer(token.content.encode(), np.uint8)
        if (
            token.lstrip
            or token.rstrip
            or token.single_word
            or (is_white_space(content) | _IS_PUNCTUATION[content]).any()
        ):
            return False
    has_all_bytes = all(
        tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
    )
    return (
        has_all_bytes and pre_tokenizer.use_regex and not pre_tokenizer.add_prefix_space
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token, indexed by token id."""
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


def _word_boundaries(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return byte positions where a byte-level tokenizer is guaranteed to split, including all `offsets`.

    Boundaries fall before whitespace that follows non-whitespace, and before any of ``.,;:!?`` after an ASCII letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(is_white_space(data[2:]) & (data[1:-1] > ord(" "))) + 2
    is_boundary[
        spaces[(data[spaces - 1] < 0x80) | ~_MAY_PRECEDE_WIDE_SPACE[data[spaces - 2]]]
    ] = True
    punct_candidates = np.flatnonzero(data[1:] - ord("!") <= ord("?") - ord("!")) + 1
    is_boundary[
        punct_candidates[
            _IS_PUNCTUATION[data[punct_candidates]]
            & ((data[punct_candidates - 1] | 0x20) - ord("a") < 26)
        ]
    ] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
