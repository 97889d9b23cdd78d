"""A skip-chain conditional random field (CRF) for document-level token labeling.

In addition to the linear-chain edges between adjacent tokens, skip edges link each mention of a word to its first
mention in the document, regardless of case or distance (Sutton and McCallum, "Collective Segmentation and Labeling
of Distant Entities in Information Extraction", 2004). For example, "Dr. Okafor" on the first page lets a standalone
"OKAFOR" on the last be tagged as a name. Skip edges create cycles, so inference uses loopy belief propagation.

A token becomes a variable if it contains an uppercase letter or a digit, is one of the words right after a learned
cue, or is another mention of such a token. All other tokens are treated as non-entities and only provide context.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from carestrata.llm.arrays import (
    HASH_MULTIPLIER,
    is_run_end,
    hash_spans,
    offsets_to_row_indices,
    find_true_runs,
)
from carestrata.llm.pii_patterns import Span
from carestrata.llm.text import Characters

_LOWER, _UPPER, _DIGIT, _JOINER = 1, 2, 4, 8
_LENGTH_CLASSES = np.searchsorted([1, 2, 3, 7, 11, 15, 23], np.arange(25))
_NO_FEATURE = 0
# The last features of each variable are cues, which describe its left context.
_NUM_CUES = 4
# Maximum number of consecutive words that a cue turns into variables.
_CUED_WORDS = 4
# A single space, encoded as the first of three packed separator characters.
_ONE_SPACE = ord(" ") << 32
_BP_ITERATIONS = 4
# Minimum document frequency of a feature, and minimum fraction of a cue's occurrences that must be PII.
_MIN_TEXTS, _MIN_CUE_PRECISION = 8, 0.95
# L2 regularisation strength, then Adam's learning rate and moment decay rates.
_L2_PENALTY = 0.01
_RATE, _MEAN_DECAY, _SQUARE_DECAY = 0.6, 0.8, 0.8


class FactorGraph:
    """The CRF variables for a batch of texts: their offsets, hashed `features` and connecting `edges`.

    Cues are looked up in the `known` features. If `known` is None, every token is a variable.
    """

    def __init__(self, texts: list[str], known: pd.Index | None = None):
        characters = Characters(texts)
        char_classes = characters.translate(_character_class, np.uint8)
        lower_chars = characters.translate(
            lambda character: ord(character.lower()[0]) % 0xFFFF, np.uint16
        )
        starts, ends = find_true_runs(char_classes > 0)
        bounds = np.searchsorted(starts, characters.offsets)
        text_ids = offsets_to_row_indices(bounds)
        word_hashes = hash_spans(lower_chars, starts, ends)
        class_flags = np.bitwise_or.reduceat(char_classes, starts)
        shapes = (class_flags | char_classes[starts] << 4).astype(np.uint64)
        is_lower = class_flags & (_UPPER | _DIGIT) == 0

        def shift_within_text(values: np.ndarray, step: int) -> np.ndarray:
            neighbours = np.arange(len(values)) + step
            return np.roll(values, -step) * (
                (neighbours >= bounds[text_ids]) & (neighbours < bounds[text_ids + 1])
            )

        def pack_separators(positions: np.ndarray, step: int) -> np.ndarray:
            """Pack up to three characters from each of `positions`, stopping at a token or after a newline."""
            packed = np.zeros(len(positions), np.uint64)
            is_active = np.ones(len(positions), bool)
            for distance in range(3):
                char_codes = lower_chars.take(positions + distance * step, mode="clip")
                is_active &= (
                    char_classes.take(positions + distance * step, mode="clip") == 0
                )
                packed = packed << 16 | char_codes * is_active
                is_active &= char_codes != ord("\n")
            return packed

        # Cues are learned separately for tokens with a digit, with an uppercase letter, and with neither.
        token_type = (class_flags & _DIGIT | is_lower).astype(np.uint64)
        prev_word = shift_within_text(word_hashes, -1)
        prev2_word = shift_within_text(word_hashes, -2)
        left_sep = pack_separators(starts - 1, -1)
        prev_shape = shift_within_text(shapes, -1)
        cues = _hash_features(
            (token_type, prev_word),
            (token_type, prev_word, left_sep),
            (token_type, prev_word, left_sep, prev2_word),
            (token_type, prev_shape, left_sep, prev2_word),
        )
        # The previous token's shape is too weak a signal to flag an ordinary lowercase word.
        cues[-1, is_lower] = _NO_FEATURE
        is_cued = is_lower.copy()
        if known is not None:
            is_cued &= (
                known.get_indexer(cues[:-1].ravel()).reshape(cues[:-1].shape) >= 0
            ).any(axis=0)
        cue_distances = np.zeros(len(word_hashes), np.uint64)
        for cue_distance in range(1, _CUED_WORDS + 1):
            cue_distances[is_cued & (cue_distances == 0)] = cue_distance
            is_cued = np.roll(is_cued, 1) & is_lower & (left_sep == _ONE_SPACE)

        # Assign one id per (text, word) pair, ignoring case.
        word_ids, _ = pd.factorize(
            word_hashes + text_ids.view(np.uint64) * HASH_MULTIPLIER
        )
        is_candidate = ~is_lower | (cue_distances > 0)
        var_tokens = np.flatnonzero(np.bincount(word_ids, is_candidate)[word_ids])
        self.texts = text_ids[var_tokens]
        self.starts = starts[var_tokens] - characters.offsets[self.texts]
        self.ends = ends[var_tokens] - characters.offsets[self.texts]
        self.has_digit = (
            np.bincount(self.texts, class_flags[var_tokens] & _DIGIT, len(texts)) > 0
        )

        has_plain_mention = (
            np.bincount(word_ids, ~is_candidate)[word_ids[var_tokens]] > 0
        )
        shape = shapes[var_tokens] | cue_distances[var_tokens] << 8
        word = word_hashes[var_tokens]
        left_sep = left_sep[var_tokens]
        right_sep = pack_separators(ends[var_tokens], 1)
        length_class = _LENGTH_CLASSES.take(self.ends - self.starts, mode="clip").view(
            np.uint64
        )
        word_templates = (
            (word,),
            (shape,),
            (shape, length_class),
            (shape, has_plain_mention.astype(np.uint64)),
            (shape, left_sep),
            (shape, right_sep),
            (shape, left_sep, prev_shape[var_tokens]),
            (shape, right_sep, shift_within_text(shapes, 1)[var_tokens]),
        )
        self.features = np.vstack(
            (_hash_features(*word_templates, first=_NUM_CUES + 1), cues[:, var_tokens])
        )
        # Count word features only once per word, so that many uncued mentions cannot outweigh a cued one.
        var_word_ids = pd.factorize(word_ids[var_tokens])[0]
        candidates = np.flatnonzero(is_candidate[var_tokens])
        first_mentions = candidates[
            np.unique(var_word_ids[candidates], return_index=True)[1]
        ]
        other_mentions = np.flatnonzero(
            first_mentions[var_word_ids] != np.arange(len(var_tokens))
        )
        self.features[: len(word_templates), other_mentions] = _NO_FEATURE

        chain_src = np.flatnonzero(
            (np.diff(var_tokens) == 1) & (np.diff(self.texts) == 0)
        )
        is_adjacent = self.starts[chain_src + 1] - self.ends[chain_src] == 1
        is_adjacent &= lower_chars[ends[var_tokens[chain_src]]] != ord("\n")
        chain_src = chain_src[
            is_adjacent & (var_word_ids[chain_src] != var_word_ids[chain_src + 1])
        ]
        self.chain = (chain_src, chain_src + 1)
        self.edges = []
        # Non-candidate mentions get no chain edges, whose messages would accumulate over a frequent word's mentions.
        chain_src = chain_src[
            is_candidate[var_tokens[chain_src]]
            & is_candidate[var_tokens[chain_src + 1]]
        ]
        # Lowercase words are weaker evidence for their neighbours and other mentions, so they get separate edge types.
        for src, dst in (
            (chain_src, chain_src + 1),
            (first_mentions[var_word_ids[other_mentions]], other_mentions),
        ):
            lower_counts = (
                is_lower[var_tokens[src]].astype(int) + is_lower[var_tokens[dst]]
            )
            self.edges += [
                (src[lower_counts == count], dst[lower_counts == count])
                for count in range(3)
            ]


def _character_class(character: str) -> int:
    if character.isupper():
        return _UPPER
    if character.isdigit():
        return _DIGIT
    if character in "-_":
        return _JOINER
    return _LOWER if unicodedata.category(character)[0] in "LM" else 0


def _hash_features(*templates: tuple[np.ndarray, ...], first: int = 1) -> np.ndarray:
    rows = []
    for template_id, parts in enumerate(templates, first):
        hashes = template_id << 56
        for part in parts:
            hashes = (hashes ^ hashes >> 29 ^ part) * HASH_MULTIPLIER
        rows.append(hashes)
    return np.stack(rows).view(np.int64)


@dataclass(frozen=True)
class Tagger:
    """A trained skip-chain CRF. Label 0 means non-entity, and label `i` is ``kinds[i - 1]``.

    `weights` has one row per label and one column per entry in `features`, plus a zero column for unknown features.
    `potentials` has one matrix per type of chain edge and skip edge.
    """

    kinds: tuple[str, ...]
    features: pd.Index
    weights: np.ndarray
    potentials: np.ndarray

    def spans(self, graph: FactorGraph, num_texts: int) -> list[list[Span]]:
        """Predict the entity spans of each text, merging adjacent tokens with the same most likely label."""
        columns = self.features.get_indexer(graph.features.ravel()).reshape(
            graph.features.shape
        )
        labels = propagate_beliefs(
            _unary_scores(self.weights, columns), graph.edges, self.potentials
        )[0].argmax(axis=0)
        is_start = np.ones(len(labels), bool)
        src, dst = graph.chain
        is_start[dst] = labels[src] != labels[dst]
        spans_by_text = [[] for _ in range(num_texts)]
        for first, last in zip(
            np.flatnonzero(is_start & (labels > 0)),
            np.flatnonzero(is_run_end(is_start) & (labels > 0)),
        ):
            kind = self.kinds[labels[first] - 1]
            spans_by_text[graph.texts[first]].append(
                Span(kind, int(graph.starts[first]), int(graph.ends[last]))
            )
        return spans_by_text


def _unary_scores(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return np.stack(
        [label_weights.take(features).sum(axis=0) for label_weights in weights]
    )


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)


def propagate_beliefs(
    unary_scores: np.ndarray,
    edges: Sequence[tuple[np.ndarray, np.ndarray]],
    potentials: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run loopy belief propagation. Return per-variable beliefs and expected label-pair counts per edge type."""
    scores = unary_scores.copy()
    expected_counts = np.zeros_like(potentials)
    messages = [np.zeros((2, len(unary_scores), len(src))) for src, _ in edges]
    for _ in range(_BP_ITERATIONS):
        for edge_type, ((src, dst), factor) in enumerate(
            zip(edges, np.exp(potentials))
        ):
            to_src, to_dst = messages[edge_type]
            from_src = _softmax(scores.take(src, axis=1) - to_src)
            from_dst = _softmax(scores.take(dst, axis=1) - to_dst)
            new_to_src = factor @ from_dst
            new_to_dst = factor.T @ from_src
            expected_counts[edge_type] = factor * (
                (from_src / (from_src * new_to_src).sum(axis=0)) @ from_dst.T
            )
            messages[edge_type] = np.log(np.stack((new_to_src, new_to_dst)))
            for label_scores, src_delta, dst_delta in zip(
                scores, messages[edge_type][0] - to_src, messages[edge_type][1] - to_dst
            ):
                np.add.at(label_scores, src, src_delta)
                np.add.at(label_scores, dst, dst_delta)
    return _softmax(scores), expected_counts


def fit(texts: list[str], spans: Sequence[Sequence[Span]], steps: int = 100) -> Tagger:
    """Train a tagger by maximising the likelihood of the ground-truth `spans`, approximating marginals with beliefs."""
    full_graph = FactorGraph(texts)
    kinds = tuple(sorted({span.kind for text_spans in spans for span in text_spans}))
    known_features = _select_features(
        full_graph, _spans_to_labels(full_graph, spans, kinds) > 0
    )
    graph = FactorGraph(texts, known_features)
    labels = _spans_to_labels(graph, spans, kinds)
    one_hot = np.eye(len(kinds) + 1)[:, labels]
    observed_counts = np.stack(
        [one_hot[:, src] @ one_hot[:, dst].T for src, dst in graph.edges]
    )

    features = _select_features(graph, labels > 0)
    # A cue must meet the thresholds over all tokens, not just those that became variables.
    features = features[
        features.isin(known_features)
        | ~features.isin(graph.features[-_NUM_CUES:].ravel())
    ]
    num_columns = len(features) + 1
    columns = (
        features.get_indexer(graph.features.ravel()).reshape(graph.features.shape)
        % num_columns
    )
    weights = _AdamOptimizer((len(one_hot), num_columns))
    potentials = _AdamOptimizer(observed_counts.shape)
    for step in range(steps):
        beliefs, expected_counts = propagate_beliefs(
            _unary_scores(weights.values, columns), graph.edges, potentials.values
        )
        errors, learning_rate = np.tile(one_hot - beliefs, len(columns)), _RATE * (
            1 - step / steps
        )
        weights.step(
            np.stack(
                [
                    np.bincount(columns.ravel(), label_errors, num_columns)
                    for label_errors in errors
                ]
            ),
            learning_rate,
        )
        weights.values[:, -1] = 0
        potentials.step(_tie_diagonal(observed_counts - expected_counts), learning_rate)
    return Tagger(kinds, features, weights.values, potentials.values)


def _spans_to_labels(
    graph: FactorGraph, spans: Sequence[Sequence[Span]], kinds: tuple[str, ...]
) -> np.ndarray:
    positions = graph.texts << 32 | graph.starts
    labels = np.zeros(len(graph.texts), np.int64)
    for text_id, text_spans in enumerate(spans):
        for kind, start, end in text_spans:
            labels[
                slice(
                    *np.searchsorted(
                        positions, [text_id << 32 | start, text_id << 32 | end]
                    )
                )
            ] = (kinds.index(kind) + 1)
    return labels


def _select_features(graph: FactorGraph, is_pii: np.ndarray) -> pd.Index:
    """Select features by document frequency and cue precision, as spurious ones would accumulate across mentions."""
    templates, variables = np.nonzero(graph.features != _NO_FEATURE)
    by_feature = pd.DataFrame(
        {
            "feature": graph.features[templates, variables],
            "text": graph.texts[variables],
            "is_telling": is_pii[variables]
            | (templates < len(graph.features) - _NUM_CUES),
        }
    ).groupby("feature")
    is_selected = (by_feature["text"].nunique() >= _MIN_TEXTS) & (
        by_feature["is_telling"].mean() >= _MIN_CUE_PRECISION
    )
    return is_selected.index[is_selected]


def _tie_diagonal(gradients: np.ndarray) -> np.ndarray:
    """Share one agreement weight across all labels, so that repetition alone does not favour any label."""
    return np.where(
        np.eye(gradients.shape[1]),
        gradients.trace(axis1=1, axis2=2)[:, None, None],
        gradients,
    )


class _AdamOptimizer:
    """A parameter array updated by Adam gradient ascent with L2 regularisation."""

    def __init__(self, shape: tuple[int, ...]):
        self.values, self._mean, self._square = np.zeros((3, *shape))

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        gradient = gradient - _L2_PENALTY * self.values
        self._mean += (1 - _MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - _SQUARE_DECAY) * (gradient**2 - self._square)
        # The large epsilon keeps features with little evidence from updating as fast as well-supported ones.
        self.values += learning_rate * self._mean / (np.sqrt(self._square) + 0.5)
