from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from random import Random

import pytest

from carestrata.llm import jobs
from carestrata.llm.language_id import fit_profiles, detect_language
from tests.comparison import collect_sorted_rows
from tests.llm.samples import SYLLABLES, documents, generate_prose

PROBABILITY_FLOOR = 2e-6


def features(word: str, ngram_size: int) -> list[str]:
    return (
        [
            f" {word} "[start : start + ngram_size]
            for start in range(len(word) + 3 - ngram_size)
        ]
        if ngram_size
        else [word]
    )


def extract_letter_tokens(text: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", text.lower())


def detect_language_brute_force(
    counts: dict[tuple[str, int], Counter], text: str
) -> tuple[str, float]:
    log_scores = dict.fromkeys(sorted(SYLLABLES), 0.0)
    for word in extract_letter_tokens(text):
        for ngram_size in (0, 5, 4, 3, 2, 1):
            known_features = [
                feature
                for feature in features(word, ngram_size)
                if any(feature in counts[lang, ngram_size] for lang in log_scores)
            ]
            for lang in log_scores:
                lang_counts = counts[lang, ngram_size]
                log_scores[lang] += sum(
                    math.log10(
                        max(
                            lang_counts[feature] / lang_counts.total(),
                            PROBABILITY_FLOOR,
                        )
                    )
                    / len(known_features)
                    for feature in known_features
                )
            if known_features:
                break
    best_lang = max(log_scores, key=log_scores.get)
    scale = math.sqrt(len(extract_letter_tokens(text)))
    return best_lang, 1 / sum(
        10 ** ((log_score - log_scores[best_lang]) / scale)
        for log_score in log_scores.values()
    )


@pytest.fixture(scope="module")
def training() -> list[tuple[str | None, str | None]]:
    rng = Random(1)
    return [(lang, generate_prose(rng, 40, lang)) for lang in [*SYLLABLES] * 10] + [
        (None, "zzz " * 99)
    ]


@pytest.fixture(scope="module")
def profiles(spark, training):
    languages, texts = zip(*training, *((lang, None) for lang in SYLLABLES))
    return fit_profiles(
        documents(spark, [(None, text) for text in texts], lang=languages),
        floor=PROBABILITY_FLOOR,
    )


def test_known_words_and_ngram_backoff_match_brute_force(spark, training, profiles):
    counts = {
        (lang, ngram_size): Counter() for lang in SYLLABLES for ngram_size in range(6)
    }
    for (lang, ngram_size), lang_counts in counts.items():
        words = extract_letter_tokens(
            " ".join(text for label, text in training if label == lang)
        )
        lang_counts.update(
            feature for word in words for feature in features(word, ngram_size)
        )
    rng = Random(2)
    texts = [
        f"{generate_prose(rng, 2, a)}-{generate_prose(rng, 2, b)}"
        for a in SYLLABLES
        for b in SYLLABLES
    ]
    texts += ["xßx", "QQÉQQ 12", "zzz", "wwingww", "日本語"]
    for row in detect_language(documents(spark, enumerate(texts)), profiles).collect():
        language, score = detect_language_brute_force(counts, row.text)
        assert (row.lang_pred, row.score) == (language, pytest.approx(score))


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    rows = [(None, text) for text in (None, "", " \n", "12 + ² 😀", "́")] + [
        (1, generate_prose(Random(3), 200_000, "de"))
    ] * 2
    predictions_df = detect_language(documents(spark, rows), profiles).select(
        "lang_pred", "score"
    )
    assert collect_sorted_rows(predictions_df) == [("de", 1.0)] * 2 + [("und", 0.0)] * 5


def test_held_out_accuracy(spark, sample_feed):
    rows = (
        jobs.document_languages(spark, sample_feed)
        .join(jobs.documents(spark, sample_feed), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_empty_training_and_prediction_input(spark):
    empty_profiles = fit_profiles(documents(spark, [], lang=[]))
    assert detect_language(documents(spark, []), empty_profiles).collect() == []
    assert collect_sorted_rows(
        detect_language(documents(spark, [(1, "word")]), empty_profiles).select(
            "lang_pred", "score"
        )
    ) == [("und", 0.0)]
