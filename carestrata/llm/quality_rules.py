"""Document quality scoring with weak supervision, using only built-in Spark functions.

Each rule is a labeling function that votes positive, votes negative, or abstains. There are no ground-truth
labels, so rule accuracies are estimated from agreement between rules (Dawid and Skene, 1979; Ratner et al., 2016).
Documents are filtered on their probability of being good, so a single unreliable rule cannot reject one.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from carestrata.llm.corpus import WORDS, pack_columns, quoted, stored
from carestrata.operators.relational import project

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# There are at most 3 ** MAX_RULES vote patterns, and only their counts are collected to the driver.
MAX_RULES = 12

# Smoothing prior: each rule starts with this many pseudo-votes at this accuracy.
_PRIOR_VOTES, _PRIOR_ACCURACY = 20, 0.85
_MAX_STEPS, _TOLERANCE = 500, 1e-9
_SENTENCE_END = r"""r'[^.!?](?:[.!?…。]|\.\.\.)["”»)]?\s*$'"""
_IRREGULAR_WORD = r"""r'(?<!\S)(?![\p{Ps}\p{Pi}"]?\p{L}[\p{Ll}\p{Lo}\p{M}\x27’-]*+\p{P}{0,2}+(?<!!!)(?!\S))\S'"""


@dataclass(frozen=True)
class Rule:
    """A labeling function: two SQL predicates over the `compute_signals` columns. Abstains if neither is true."""

    name: str
    against: str
    in_favour: str = "false"

    @property
    def vote(self) -> str:
        return f"CASE WHEN n_words = 0 THEN 0 WHEN {self.against} THEN -1 WHEN {self.in_favour} THEN 1 ELSE 0 END"


RULES = (
    Rule(
        "plain_words",
        against="n_odd_words > 0.35 * n_words",
        in_favour="n_odd_words < 0.15 * n_words",
    ),
    Rule(
        "letters",
        against="n_non_letters > 0.25 * word_chars",
        in_favour="n_non_letters < 0.1 * word_chars",
    ),
    Rule(
        "sentences",
        against="sentence_chars < 0.3 * word_chars",
        in_favour="sentence_chars > 0.9 * word_chars",
    ),
    Rule("symbols", against="n_symbols > 0.1 * n_words"),
    Rule("capitals", against="n_capitals > 0.3 * word_chars"),
    Rule("exclamations", against="n_exclamations > 0.2 * n_words"),
    Rule(
        "word_length", against="word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words"
    ),
    Rule(
        "vocabulary",
        against="n_distinct_words < 3 * sqrt(n_words) AND n_distinct_words < 0.5 * n_words",
    ),
    Rule("repeated_phrases", against="n_repeat_words > 0.2 * n_words"),
    Rule("repeated_lines", against="n_dup_lines > 2 AND n_dup_lines > 0.3 * n_lines"),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: tuple[float, ...]

    def probability(self, votes: Sequence[int]) -> float:
        evidence = sum(
            vote * _log_odds(accuracy)
            for vote, accuracy in zip(votes, self.accuracies)
            if vote
        )
        return 1 / (1 + math.exp(-_log_odds(self.good_share) - evidence))

    def probability_sql(self, votes_col: str) -> str:
        terms = [
            f"{votes_col}[{rule_idx}] * {_log_odds(accuracy)!r}d"
            for rule_idx, accuracy in enumerate(self.accuracies)
        ]
        return (
            f"1 / (1 + exp(-({_log_odds(self.good_share)!r}d + {' + '.join(terms)})))"
        )


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], num_rules: int
) -> LabelModel:
    """Fit the label model by expectation-maximisation, given the document count for each vote pattern."""
    model = LabelModel(0.5, (_PRIOR_ACCURACY,) * num_rules)
    sorted_patterns = sorted(pattern_counts.items())
    for _ in range(_MAX_STEPS):
        good_docs = _PRIOR_VOTES / 2
        total_docs = _PRIOR_VOTES
        correct_votes, total_votes = [_PRIOR_VOTES * _PRIOR_ACCURACY] * num_rules, [
            _PRIOR_VOTES
        ] * num_rules
        for votes, count in sorted_patterns:
            probability = model.probability(votes)
            good_docs = good_docs + count * probability
            total_docs = total_docs + count
            for rule_idx, vote in enumerate(votes):
                if vote:
                    correct_votes[rule_idx] += count * (
                        probability if vote > 0 else 1 - probability
                    )
                    total_votes[rule_idx] += count
        previous = model
        model = LabelModel(
            good_docs / total_docs,
            tuple(a / b for a, b in zip(correct_votes, total_votes)),
        )
        param_pairs = zip(
            (previous.good_share, *previous.accuracies),
            (model.good_share, *model.accuracies),
        )
        if max(abs(old - new) for old, new in param_pairs) < _TOLERANCE:
            break
    return model


def compute_signals(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return `passthrough_cols` plus the quality signals: the counts over `text` that the rules reference."""
    # Spark inlines a column that is referenced once, even into a lambda, where it is recomputed for each
    # element. To prevent this, each array gets its own projection and is referenced at least twice by the next.
    lines_expr = r"filter(split(text, '\n'), line -> line RLIKE r'\S')"
    df = project(
        project(docs, *passthrough_cols, text="coalesce(text, '')"),
        "*",
        words=WORDS,
        lines=lines_expr,
    )
    ngram_col = "words"
    for half_width in (1, 2, 4):
        length_expr = f"greatest(size({ngram_col}) - {half_width}, 0)"
        slice_args = f"slice({ngram_col}, 1, {length_expr}), slice({ngram_col}, {half_width + 1}, {length_expr})"
        ngram_col = f"windows_of_{2 * half_width}"
        df = project(
            df, "*", **{ngram_col: f"zip_with({slice_args}, (a, b) -> xxhash64(a, b))"}
        )
    sorted_expr = f"sort_array(transform({ngram_col}, (hash, at) -> named_struct('hash', hash, 'at', at)))"
    df = project(
        df,
        "*",
        by_hash=f"if(size(array_distinct({ngram_col})) < size({ngram_col}), {sorted_expr}, array())",
    )
    duplicate_predicate = "(window, i) -> window.hash IN (get(by_hash, i - 1).hash, get(by_hash, i + 1).hash)"
    df = project(
        df, "*", repeats=f"sort_array(filter(by_hash, {duplicate_predicate}).at)"
    )

    sentence_length_expr = f"if(right(line, 8) RLIKE {_SENTENCE_END}, length(line), 0)"
    signal_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _array_sum(
            "transform(repeats, (at, i) -> least(8, get(repeats, i + 1) - at))"
        ),
        "n_lines": "size(lines)",
        "n_distinct_words": "size(array_distinct(words))",
        "n_odd_words": f"regexp_count(text, {_IRREGULAR_WORD})",
        "n_non_letters": r"regexp_count(text, r'[^a-z\s\p{L}\p{M}]')",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
        "n_exclamations": "octet_length(text) - octet_length(replace(text, '!'))",
        "sentence_chars": _array_sum(
            f"transform(lines, line -> {sentence_length_expr})"
        ),
    }
    return project(
        df,
        *passthrough_cols,
        **{name: f"bigint({expr})" for name, expr in signal_exprs.items()},
    )


def _array_sum(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0L, (total, number) -> total + number)"


def assess_quality(
    docs: DataFrame,
    columns: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each row's `columns`, quality signals, `votes`, `base_failed`, `quality` (a probability) and `kept`.

    A document is kept if its quality is at least `min_probability`, unless it fails the base check: fewer than
    `MIN_WORDS` words, or more than `MAX_REPEATED_PERCENT` of them in 8-grams repeated within the document. Null
    or empty texts are therefore never kept. The label model is fitted on all rows, including duplicates. Result
    columns replace input columns with the same name.
    """
    scored_df = _score_documents(docs, columns, rules, min_probability)
    result_cols = scored_df.columns[1:]
    return scored_df.selectExpr(
        *(f"row.{quoted(name)}" for name in columns if name.lower() not in result_cols),
        *result_cols,
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that `assess_quality` marks as kept, with all input columns unchanged."""
    return (
        _score_documents(docs, docs.columns, rules, min_probability)
        .filter("kept")
        .select("row.*")
    )


def _score_documents(
    docs: DataFrame,
    columns: Sequence[str],
    rules: Sequence[Rule],
    min_probability: float,
) -> DataFrame:
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"There must be 1 to {MAX_RULES} rules, not {len(rules)}")
    signals_df = stored(
        compute_signals(project(docs, "text", row=pack_columns(columns)), "row"),
        "quality-signals",
    )
    votes_df = project(
        signals_df,
        "*",
        votes=f"array({', '.join(rule.vote for rule in rules)})",
        base_failed=f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words",
    )
    pattern_counts = {
        tuple(votes): count
        for votes, count in votes_df.groupBy("votes").count().collect()
    }
    scored_df = project(
        votes_df,
        "*",
        quality=fit_label_model(pattern_counts, len(rules)).probability_sql("votes"),
    )
    return project(
        scored_df, "*", kept=f"NOT base_failed AND quality >= {min_probability}"
    )
