from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from carestrata.llm import language_model
from carestrata.llm.language_model import score, train
from carestrata.llm.maxent import NUM_CELLS, Maxent
from tests.comparison import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_prose, tokenize


def generate_patterned_text(rng: Random, num_phrases: int) -> str:
    """Generate text with words that are predictable from the word one or two positions earlier."""
    phrase_ids = rng.choices(range(12), k=num_phrases)
    return " ".join(
        f"open{n} next{n} any{rng.randrange(9)} close{n}" for n in phrase_ids
    )


@pytest.mark.parametrize(
    "frequent_tokens", [1 << 19, 20], ids=["all in tasks", "most by join"]
)
def test_base_scores_match_brute_force(spark, frequent_tokens):
    rng = Random(1)
    training_rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(rng, 50_000), "ONE One"]),
        (None, "one"),
        (None, "one"),
    ]
    scoring_rows = [
        *training_rows,
        (100, generate_prose(rng, 80, "de")),
        (101, generate_prose(rng, 80)),
    ]
    model = train(documents(spark, training_rows), frequent_tokens, folds=1)

    counts = Counter(
        token for _, text in training_rows for token in [*tokenize(text), None]
    )
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    results = score(documents(spark, scoring_rows), model, ("text", "score")).collect()
    assert len(results) == len(scoring_rows)
    for row in results:
        token_counts = [counts[token] for token in [*tokenize(row.text), None]]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 0.1) / denominator) for count in token_counts)
        )
        assert -math.inf < row.score < 0


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark):
    rng = Random(2)
    model = train(
        documents(
            spark, [(doc_id, generate_patterned_text(rng, 40)) for doc_id in range(300)]
        )
    )
    words = generate_patterned_text(rng, 100).split()
    texts = enumerate([" ".join(words), " ".join(rng.sample(words, len(words)))])
    original, shuffled = (
        score(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert (
        original.score > 0.7 * original.base_score
        and shuffled.score < shuffled.base_score
    )


def test_rare_words_predict_language_of_following_words(spark):
    rng = Random(4)

    def generate_text(language: int) -> str:
        return " ".join(
            f"l{language}w{rng.randrange(5000) * (rng.random() > 0.05)}"
            for _ in range(200)
        )

    model = train(
        documents(
            spark, [(doc_id, generate_text(doc_id % 4)) for doc_id in range(1200)]
        )
    )
    for row in score(
        documents(spark, enumerate(map(generate_text, range(4)))), model
    ).collect():
        # Language is the only signal in this data; conditioning on it makes each word four times as likely.
        assert 10 ** ((row.score - row.base_score) / row.n_tokens) > 2.5


def test_words_outside_frequent_vocabulary_have_distinct_contexts(spark):
    def make_bigrams(shift: int) -> list[str]:
        return [f"rare{n} next{(n + shift) % 4}" for n in range(200)]

    model = train(documents(spark, enumerate(make_bigrams(0) * 30)), frequent_tokens=5)
    seen_rows, unseen_rows = (
        score(documents(spark, enumerate(make_bigrams(n))), model)
        .orderBy("doc_id")
        .collect()
        for n in (0, 1)
    )
    assert all(
        seen.score > unseen.score + math.log10(2)
        for seen, unseen in zip(seen_rows, unseen_rows)
    )


def test_model_update_bytes_scale_with_corpus_size(spark, monkeypatch):
    original_move_rows = language_model._move_rows

    def measure_update_bytes(num_docs: int) -> int:
        bytes_sent = spark.sparkContext.accumulator(0)

        def spy_move_rows(*args):
            for batch in original_move_rows(*args):
                bytes_sent.add(batch.nbytes)
                yield batch

        monkeypatch.setattr(language_model, "_move_rows", spy_move_rows)
        docs = documents(
            spark,
            [
                (doc_id, generate_prose(Random(doc_id), 150))
                for doc_id in range(num_docs)
            ],
        )
        model = train(docs.repartition(16), table_bits=8, folds=1)
        assert (model.maxent.visits.sum(axis=-1) == model.vocabulary.total).all()
        return bytes_sent.value

    assert 3 <= round(measure_update_bytes(500) / measure_update_bytes(100)) <= 5


def test_conditional_probabilities_sum_to_one():
    rng = np.random.default_rng(3)
    priors = rng.dirichlet(np.ones(NUM_CELLS)) * (np.arange(NUM_CELLS) < 200)
    priors /= priors.sum()
    model = Maxent(priors, table_bits=8)
    cells = np.tile(rng.integers(200, size=50), 100)
    model.learn(np.array([0, len(cells)]), cells + 1, cells)

    continuations = np.column_stack(
        (np.tile(cells[:3], (200, 1)), np.arange(200))
    ).ravel()
    log_gains = model.log_gains(
        np.arange(0, len(continuations) + 1, 4), continuations + 1, continuations
    )[3::4]
    assert (priors[:200] * np.exp(log_gains)).sum() == pytest.approx(1, abs=1e-5)
    assert log_gains.argmax() == cells[3]


def test_empty_training_and_scoring_input(spark):
    model = train(documents(spark, []), folds=1)
    assert score(documents(spark, []), model).count() == 0
    assert collect_sorted_rows(score(documents(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0.0, 0.0)
    ]
