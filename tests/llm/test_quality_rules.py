from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest

from carestrata.llm import jobs
from carestrata.llm.quality_rules import (
    RULES,
    Rule,
    assess_quality,
    fit_label_model,
    filter_by_quality,
    compute_signals,
)
from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    uses_python_udf,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_quality_metrics(text: str | None) -> tuple:
    words = re.findall(r"\S+", text or "", re.ASCII)
    lines = [
        line for line in (text or "").split("\n") if re.search(r"\S", line, re.ASCII)
    ]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def generate_low_quality_texts(rng: Random) -> list[str]:
    """Generate texts with excessive symbols, capitalization or repetition."""
    words = generate_prose(rng, 90).split()
    return [
        " | ".join(words) + " |",
        "### ".join(words) + "$$$",
        "!! ".join(words).upper() + "!!",
        "buy now " * 40,
    ]


def test_metrics_match_brute_force_on_edge_cases(spark):
    rng = Random(1)
    phrase = generate_prose(rng, 9)
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_low_quality_texts(rng),
        "a\na\r\n a\na\n \n \nb",
        generate_prose(rng, 60_000) + f" {phrase} x {phrase}",
    ]
    texts += [" ".join(rng.choices("ab", k=length)) for length in (7, 8, 9, 19, 20, 60)]
    texts += [f"{phrase} {generate_prose(rng, length)} {phrase}" for length in (41, 42)]
    rows = [*enumerate(texts), (None, phrase), (3, texts[3])]
    assessed_df = assess_quality(documents(spark, rows), ["doc_id", "kept", "a.b"])
    assert collect_sorted_rows(
        assessed_df.select("doc_id", *METRIC_COLUMNS)
    ) == sort_rows((doc_id, *compute_quality_metrics(text)) for doc_id, text in rows)
    assert assessed_df.filter(
        "base_failed AND kept OR `a.b` <> 'a.b' OR quality NOT BETWEEN 0 AND 1"
    ).isEmpty()


def test_label_model_recovers_accuracies_without_labels():
    rng = Random(2)
    accuracies = (0.95, 0.85, 0.75, 0.55)
    true_labels = [1 if rng.random() < 0.7 else -1 for _ in range(20_000)]
    vote_pattern_counts = Counter(
        tuple(
            (rng.random() < 0.8) * (label if rng.random() < accuracy else -label)
            for accuracy in accuracies
        )
        for label in true_labels
    )
    model = fit_label_model(vote_pattern_counts, len(accuracies))
    assert (model.good_share, *model.accuracies) == pytest.approx(
        (0.7, *accuracies), abs=0.02
    )


def test_filter_drops_only_low_quality_documents_despite_noisy_rule(spark):
    rng = Random(3)
    clean_texts = [
        generate_prose(rng, rng.randint(25, 300), language)
        for language in ("en", "de", "fr") * 40
    ]
    docs_df = documents(
        spark,
        enumerate(
            [
                *clean_texts,
                *generate_low_quality_texts(rng),
                *generate_low_quality_texts(rng),
                None,
            ]
        ),
    )
    filtered_df = filter_by_quality(
        docs_df, (*RULES, Rule("coin", against="n_words % 2 = 0"))
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs_df.filter(f"doc_id < {len(clean_texts)}")
    )


def test_predictions_agree_with_held_out_labels(spark, sample_feed):
    labels_df = spark.read.parquet(f"{sample_feed}/labels.parquet").selectExpr(
        "doc_id", "quality = 1 AS is_good"
    )
    assessed_df = (
        jobs.document_quality(spark, sample_feed)
        .filter("n_words >= 20")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = Counter(
        collect_sorted_rows(assessed_df.select("is_good", "kept"))
    )
    assert confusion_matrix[True, False] <= 0.02 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] <= 0.1 * confusion_matrix[False, False]


def test_handles_empty_input_and_uses_no_python_udf(spark):
    assert filter_by_quality(documents(spark, [])).count() == 0
    assert not uses_python_udf(compute_signals(documents(spark, [(1, "a")])))
