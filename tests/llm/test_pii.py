"""Test PII detection and redaction. All names, addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import hashlib
import re
from itertools import product
from random import Random

import numpy as np
import pytest

from carestrata.llm import jobs
from carestrata.llm.pii import detect_pii, fit_tagger, redact, find_pii_spans
from carestrata.llm.pii_patterns import pattern_spans
from carestrata.llm.skip_chain import propagate_beliefs
from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_prose


def passes_luhn(digits: str) -> bool:
    products = (
        str(int(digit) * (1 + position % 2))
        for position, digit in enumerate(reversed(digits))
    )
    return sum(map(int, "".join(products))) % 10 == 0


def plain_matches(text: str) -> list[tuple[str, int, int]]:
    """Find PII spans using unoptimized reference regexes."""
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match, digits: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    rng = Random(1)
    return fit_tagger(
        documents(
            spark,
            enumerate(
                [*EDGE_CASE_TEXTS, *(generate_prose(rng, 60) for _ in range(600))]
            ),
        )
    )


def find_pii(tagger, text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end in find_pii_spans(tagger, ["Dr.", text, "Other"])[1]
    ]


def test_pattern_spans_match_reference_regexes():
    rng = Random(2)
    parts = [*"@@..--+ (a1é٣", "b.c", "255", "256", "0007", "1.2.3"]
    parts += ["4111 1111-", "11111111", "+1 555", "4111" + "1" * 12]
    texts = ["".join(rng.choices(parts, k=rng.randrange(16))) for _ in range(20_000)]
    expected = list(map(plain_matches, texts))
    assert list(map(pattern_spans, texts)) == expected
    assert len({kind for spans in expected for kind, *_ in spans}) == 4


def test_patterns_take_linear_time_on_long_runs():
    assert (
        pattern_spans("7" * 10**6 + ".1.1.1 " + "a" * 10**6 + "@ " + " @a.b" * 10**5)
        == []
    )


def test_loopy_belief_propagation_approximates_exact_marginals():
    rng = np.random.default_rng(3)
    unary_scores = rng.normal(size=(3, 4))
    potentials = rng.normal(scale=0.5, size=(2, 3, 3))
    edges = [(np.array([0, 2]), np.array([1, 3])), (np.array([0, 1]), np.array([2, 3]))]
    exact = np.zeros_like(unary_scores)
    for labels in map(np.array, product(range(3), repeat=4)):
        pairwise_score = sum(
            potential[labels[a], labels[b]].sum()
            for potential, (a, b) in zip(potentials, edges)
        )
        exact[labels, range(4)] += np.exp(
            unary_scores[labels, range(4)].sum() + pairwise_score
        )
    assert propagate_beliefs(unary_scores, edges, potentials)[0] == pytest.approx(
        exact / exact.sum(axis=0), abs=0.01
    )


@pytest.mark.parametrize("repeats", [1, 15])
def test_label_propagates_to_distant_mentions_only_with_context_cue(tagger, repeats):
    rng = Random(4)
    later_mentions = "".join(
        f"{generate_prose(rng, 90)} The old {name} went on. "
        for name in ("Okafor", "OKAFOR") * repeats
    )
    assert find_pii(tagger, f"We sailed to Okafor today. {later_mentions}") == []
    expected = [
        ("name", name) for name in ("Ada Okafor", *("Okafor", "OKAFOR") * repeats)
    ]
    assert (
        find_pii(tagger, f"We met Dr. Ada Okafor today. {later_mentions}") == expected
    )


def test_detects_held_out_mentions_without_false_positives(tagger):
    rng = Random(5)
    cases = {
        "ask Mrs. {} about it": ("name", "Brightwater"),
        "so my name is {} and": ("name", "Jo Quillfeather"),
        "mit Frau {} am": ("name", "Müller-Lüdenscheid"),
        'set token = "{}" there': ("secret", "0f" * 20),
        "use password={} now": ("secret", "hunter2hunter2"),
        "see MRN: {} again": ("number", "0012345"),
        "by card {} today": ("number", "4111111111111111 1225"),
    }
    for template, (kind, value) in cases.items():
        assert find_pii(
            tagger,
            f"{generate_prose(rng, 40)} {template.format(value)} {generate_prose(rng, 40)}",
        ) == [(kind, value)]
    clean_texts = [
        generate_prose(rng, 300, language) for language in ("en", "fr") * 50
    ] + [f"see commit {'0f' * 20} there"]
    assert not any(find_pii_spans(tagger, clean_texts))


def test_detects_uncapitalized_pii_from_context_cue_or_other_mention(tagger):
    rng = Random(7)
    cases = {
        "we met Dr. Okafor today, and then okafor left": [
            ("name", "Okafor"),
            ("name", "okafor"),
        ],
        "we sailed to Okafor today, and then okafor sank": [],
        "so my name is jo smith, and smith is short": [
            ("name", "jo smith"),
            ("name", "smith"),
        ],
        'set password = "correcthorse" there': [("secret", "correcthorse")],
        "so my name is 山田太郎, thanks": [("name", "山田太郎")],
        'a password reset, written by hand, with color = "darkgreen"': [],
    }
    assert {
        text: find_pii(
            tagger, f"{generate_prose(rng, 40)} {text} {generate_prose(rng, 40)}"
        )
        for text in cases
    } == cases


def test_redaction_masks_only_pii_spans(spark, tagger):
    long_text = generate_prose(Random(6), 200_000)
    cases = {text: text for text in EDGE_CASE_TEXTS} | {
        "é😀 a.b@mail.example, 10.0.0.1 or +1 (555) 010-0199": "é😀 [EMAIL], [IP] or [PHONE]",
        "4111111111111111@mail.example and 4111111111111112": "[EMAIL] and 4111111111111112",
        f"{long_text} x@y.example": f"{long_text} [EMAIL]",
    }
    docs = documents(spark, [(None, text) for text in [*cases] * 2])
    redacted_df = redact(docs, tagger)
    assert redacted_df.columns == docs.columns
    assert collect_sorted_rows(redacted_df.select("text")) == sort_rows(
        (text,) for text in [*cases.values()] * 2
    )
    for row in detect_pii(docs, tagger).collect():
        assert list(map(tuple, row.spans)) == pattern_spans(row.text or "")


def test_job_keeps_all_regex_matches_and_adds_only_secrets(spark, sample_feed):
    for row in (
        jobs.personal_data(spark, sample_feed)
        .join(jobs.documents(spark, sample_feed), "doc_id")
        .collect()
    ):
        regex_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in plain_matches(row.text)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(regex_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(regex_spans)
        secret_spans = [
            f"secret:{match.start(1)}:{match.end(1)}"
            for match in re.finditer(r'token = "(\w+)"', row.text)
        ]
        assert row.spans == ",".join(regex_spans + secret_spans)


def test_empty_input(spark):
    docs = documents(spark, [])
    assert redact(docs, fit_tagger(docs, examples=20)).collect() == []
