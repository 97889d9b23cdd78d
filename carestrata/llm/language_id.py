"""Word-based language identification with character n-gram backoff for out-of-vocabulary words.

Follows Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification" (2016).
A word found in any profile is scored by its log frequency in each language. Other words get the mean score of
their longest character n-grams found in any profile. A word is a run of Unicode letters and combining marks.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from carestrata.llm.arrays import (
    hash_spans,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    find_true_runs,
)
from carestrata.llm.batches import apply_text_udf, split_batches
from carestrata.llm.corpus import VALID_TEXT, stored, uniform
from carestrata.llm.text import Characters
from carestrata.operators.relational import aggregate, project

UNDETERMINED = "und"
# Sentinel n-gram length for whole-word features.
_WHOLE_WORD = 0


class Frequencies:
    """Per-language scores, log10(frequency / floor), for whole words or for n-grams of a single length."""

    def __init__(
        self, features: np.ndarray, language_ids: np.ndarray, gains: np.ndarray
    ):
        order = np.lexsort((language_ids, features))
        unique_features, sizes = np.unique(features, return_counts=True)
        self._index = pd.Index(unique_features)
        self._offsets = sizes_to_offsets(sizes)
        self._languages = language_ids[order]
        self._gains = gains[order]

    def add_means(
        self, scores: np.ndarray, word_ids: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        """Add the mean score of each word's known `features` to its `scores` column. Return a mask of scored words."""
        feature_ids = self._index.get_indexer(features)
        word_ids = word_ids[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        match_counts = np.bincount(word_ids, minlength=scores.shape[1])
        sizes = self._offsets[feature_ids + 1] - self._offsets[feature_ids]
        entries = concat_ranges(self._offsets[feature_ids], sizes)
        word_ids = np.repeat(word_ids, sizes)
        flat_indices = self._languages[entries] * scores.shape[1] + word_ids
        np.add.at(
            scores.reshape(-1),
            flat_indices,
            self._gains[entries] / match_counts[word_ids],
        )
        return match_counts > 0


@dataclass(frozen=True)
class LanguageProfiles:
    """A fitted model: `languages`, most common first, and `frequencies` keyed by n-gram length in backoff order."""

    languages: tuple[str, ...]
    frequencies: dict[int, Frequencies]


def fit_profiles(
    labelled_docs: DataFrame,
    sample_size: int = 5000,
    max_ngram_length: int = 5,
    floor: float = 2e-6,
) -> LanguageProfiles:
    """Fit profiles on `text` and non-null `lang`, sampling up to roughly `sample_size` rows per language.

    Relative frequencies below `floor` are clipped to it, so each profile stores at most
    ``1 / floor`` words and as many n-grams of each length.
    """
    labelled_docs = labelled_docs.where("lang IS NOT NULL")
    doc_counts = stored(
        aggregate(labelled_docs, "lang", documents="count(*)"), "language-sizes"
    )
    languages = tuple(
        row.lang
        for row in sorted(
            doc_counts.collect(), key=lambda row: (-row.documents, row.lang)
        )
    )
    sample_candidates = project(
        labelled_docs, "lang", "text", draw=uniform("doc_id", "octet_length(text)")
    ).join(doc_counts, "lang")
    sample = project(
        sample_candidates.where(f"draw * documents < {sample_size}"),
        "lang",
        text=VALID_TEXT,
    )

    lengths = (_WHOLE_WORD, *range(max_ngram_length, 0, -1))
    partial_counts = sample.mapInArrow(
        partial(_emit_ngram_counts, lengths),
        "lang string, length long, feature long, count long",
    )
    counts = stored(
        aggregate(partial_counts, "lang", "length", "feature", count="sum(count)"),
        "language-counts",
    )
    totals = stored(
        aggregate(counts, "lang", "length", total="sum(count)"), "language-totals"
    )
    gain_expr = f"log10(count / total / {floor!r}d)"
    gains = project(
        counts.join(totals, ["lang", "length"]),
        "lang",
        "length",
        "feature",
        gain=gain_expr,
    )
    gains_table = gains.where("gain > 0").toArrow()

    frequencies = {}
    for length in lengths:
        length_gains = gains_table.filter(pc.field("length") == length)
        language_ids = pd.Index(languages).get_indexer(length_gains["lang"].to_numpy())
        frequencies[length] = Frequencies(
            length_gains["feature"].to_numpy(),
            language_ids,
            length_gains["gain"].to_numpy(),
        )
    return LanguageProfiles(languages, frequencies)


def detect_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add or replace the `lang_pred` and `score` (0 to 1) columns, using only `text`.

    Null texts and texts without letters get `UNDETERMINED` with a score of 0, as do all texts if `profiles` has
    no languages. Ties, such as for an unknown script, resolve to the most common language.
    """
    prediction = apply_text_udf(
        partial(_predict_languages, profiles),
        "struct<lang_pred: string, score: double>",
    )
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


class _Vocabulary:
    """The distinct lowercase words in a batch. The word ids of text `t` are ``words[bounds[t]:bounds[t + 1]]``."""

    def __init__(self, texts: pa.Array):
        characters = Characters(texts.to_pylist())
        self._letters = characters.translate(_normalize_character, np.uint32)
        starts, ends = find_true_runs(self._letters != ord(" "))
        self.bounds = np.searchsorted(starts, characters.offsets)
        self.has_letter = np.logical_or.reduceat(
            characters.translate(str.isalpha, bool), characters.offsets[:-1]
        )
        self.words, self._hashes = pd.factorize(
            hash_spans(self._letters, starts, ends).view(np.int64)
        )
        self.size = len(self._hashes)
        occurrence_indices = np.empty(self.size, np.int64)
        occurrence_indices[self.words] = np.arange(len(self.words))
        self._starts = starts[occurrence_indices]
        self._ends = ends[occurrence_indices]

    def features(
        self, word_ids: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word id and hash of every n-gram in the given distinct words, space-padded on both sides."""
        if length == _WHOLE_WORD:
            return word_ids, self._hashes[word_ids]
        ngram_counts = np.maximum(
            self._ends[word_ids] - self._starts[word_ids] + 3 - length, 0
        )
        starts = concat_ranges(self._starts[word_ids] - 1, ngram_counts)
        return word_ids[
            offsets_to_row_indices(sizes_to_offsets(ngram_counts))
        ], hash_spans(self._letters, starts, starts + length).view(np.int64)


def _normalize_character(character: str) -> int:
    return ord(
        character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
    )


def _emit_ngram_counts(
    lengths: tuple[int, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    language_batches = (
        batch.filter(pc.equal(batch["lang"], lang))
        for batch in batches
        for lang in batch["lang"].unique()
    )
    for batch in split_batches(language_batches):
        vocabulary = _Vocabulary(batch["text"])
        word_counts = np.bincount(vocabulary.words, minlength=vocabulary.size)
        for length in lengths:
            word_ids, features = vocabulary.features(np.arange(vocabulary.size), length)
            feature_ids, unique_features = pd.factorize(features)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(batch["lang"][0], len(unique_features)),
                    "length": np.full(len(unique_features), length),
                    "feature": unique_features,
                    "count": np.bincount(feature_ids, word_counts[word_ids]).astype(
                        np.int64
                    ),
                }
            )


def _predict_languages(profiles: LanguageProfiles, texts: pa.Array) -> pa.Array:
    languages = profiles.languages or (UNDETERMINED,)
    vocabulary = _Vocabulary(texts)
    scores = np.zeros((len(languages), vocabulary.size))
    unscored_ids = np.arange(vocabulary.size)
    for length, frequencies in profiles.frequencies.items():
        unscored_ids = unscored_ids[
            ~frequencies.add_means(scores, *vocabulary.features(unscored_ids, length))[
                unscored_ids
            ]
        ]

    totals = np.stack(
        [
            row_sums(vocabulary.bounds, language_scores[vocabulary.words])
            for language_scores in scores
        ]
    )
    # Words in a text are strongly correlated, so divide the log odds by the square root of the word count.
    odds = 10 ** (
        (totals - totals.max(axis=0))
        / np.sqrt(np.maximum(np.diff(vocabulary.bounds), 1))
    )
    is_determined = vocabulary.has_letter & bool(profiles.languages)
    predictions = pa.array([*languages, UNDETERMINED]).take(
        np.where(is_determined, totals.argmax(axis=0), len(languages))
    )
    return pa.StructArray.from_arrays(
        [predictions, is_determined / odds.sum(axis=0)], ["lang_pred", "score"]
    )
