"""Generate labelled training examples by injecting synthetic PII mentions into lines of an unlabelled corpus.

Each person is introduced once with a cue phrase and then mentioned without it. Negative examples have the same
form and repetition pattern, but no person cue. The tagger must therefore learn both the cues and how to propagate
a label between mentions, while the original lines provide examples of non-PII text from the corpus.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from random import Random

from carestrata.llm.pii_patterns import Span

# Phrases that introduce a person, in English, German, French and Spanish.
PERSON_CUES = (
    "Mr. {}",
    "Mrs. {}",
    "Ms. {}",
    "Mx. {}",
    "Mr {}",
    "Mrs {}",
    "Dr. {}",
    "Dr {}",
    "Prof. {}",
    "Nurse {}",
    "Dear {},",
    "my name is {}",
    "signed by {}",
    "written by {}",
    "please contact {}",
    "Name: {}",
    "Patient: {}",
    "Regards, {}",
    "Herr {}",
    "Frau {}",
    "ich heiße {}",
    "mein Name ist {}",
    "Monsieur {}",
    "Madame {}",
    "Mme {}",
    "je m'appelle {}",
    "Señor {}",
    "Señora {}",
    "Sra. {}",
    "me llamo {}",
)
# Cues that mark even a lowercase word as a name, unlike "written by" in "written by hand".
STRONG_PERSON_CUES = (
    "Mr. {}",
    "Mrs. {}",
    "Mx. {}",
    "Dr. {}",
    "Prof. {}",
    "Sra. {}",
    "my name is {}",
    "Name: {}",
    "Patient: {}",
    "ich heiße {}",
    "mein Name ist {}",
    "je m'appelle {}",
    "me llamo {}",
)
# Contexts for capitalised words that are not person names.
NON_PERSON_CUES = (
    "{}",
    "{}",
    "in {}",
    "the {}",
    "from {}",
    "this is {}",
    "made by {}",
    "{} Ltd.",
    "Title: {}",
    "See {}.",
    "das ist {}",
)
# Keywords for credentials, personal ID numbers and non-PII values, and templates for assigning values to them.
SECRET_KEYWORDS = (
    "token",
    "access_token",
    "api_key",
    "apikey",
    "secret",
    "client_secret",
    "password",
    "passwd",
    "Bearer",
)
ID_NUMBER_KEYWORDS = ("account", "card", "IBAN", "MRN", "passport", "SSN")
NON_PII_KEYWORDS = (
    "commit",
    "checksum",
    "sha1",
    "version",
    "order",
    "model",
    "id",
    "build",
    "color",
    "and",
)
ASSIGNMENT_TEMPLATES = (
    ' = "{}"',
    " = '{}'",
    '="{}"',
    "={}",
    " = {}",
    ": {}",
    '": "{}"',
    " {}",
)

_CUE_TEXTS = [*(cue.partition(" {}")[0] for cue in PERSON_CUES), *SECRET_KEYWORDS]
_ANY_CUE = re.compile(
    rf"\b(?:{'|'.join(map(re.escape, _CUE_TEXTS))})(?!\w)", re.IGNORECASE
)
_LINES_PER_EXAMPLE = 3
_ALPHABETS = (
    "0123456789abcdef",
    string.ascii_letters + string.digits,
    string.ascii_uppercase + string.digits,
)

# (template, placeholder value, PII kind or None for non-PII)
_Mention = tuple[str, str, str | None]


def generate_synthetic_examples(
    lines: Sequence[str], num_examples: int, seed: int = 0
) -> tuple[list[str], list[list[Span]]]:
    """Return texts built from `lines` and the PII spans injected into each. Lines are reused if there are too few.

    Lines that already contain a cue may hold real PII, so they are excluded rather than labelled as non-PII.
    """
    rng, lines = Random(seed), [
        line for line in lines if not _ANY_CUE.search(line)
    ] or [""]
    corpus_words = [
        word
        for line in lines
        for word in line.split()
        if word.rstrip(",.").isalpha() and word == word.lower()
    ]
    examples = []
    for start in range(0, num_examples * _LINES_PER_EXAMPLE, _LINES_PER_EXAMPLE):
        base_text = "\n".join(
            lines[(start + offset) % len(lines)] for offset in range(_LINES_PER_EXAMPLE)
        )
        mentions = _generate_proper_noun_mentions(rng, NON_PERSON_CUES, None)
        if rng.random() < 0.6:
            mentions += _generate_proper_noun_mentions(rng, PERSON_CUES, "name")
        mentions += _generate_assignment_mentions(
            rng,
            _generate_secret_key(rng),
            *rng.choice([(SECRET_KEYWORDS, "secret"), (NON_PII_KEYWORDS, None)]),
        )
        mentions += _generate_assignment_mentions(
            rng,
            _generate_id_number(rng),
            *rng.choice([(ID_NUMBER_KEYWORDS, "number"), (NON_PII_KEYWORDS, None)]),
        )
        mentions += _generate_lowercase_mentions(
            rng, *rng.choice([(STRONG_PERSON_CUES, "name"), (NON_PERSON_CUES, None)])
        )
        mentions += _generate_alphabetic_secret_mentions(rng)
        examples.append(_inject_mentions(rng, base_text, mentions, corpus_words))
    return [text for text, _ in examples], [spans for _, spans in examples]


def _generate_proper_noun_mentions(
    rng: Random, cues: Sequence[str], kind: str | None
) -> list[_Mention]:
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 10))).title()
        for _ in range(3)
    ]
    words = words[: rng.choice((1, 1, 2, 2, 2, 3))]
    mentions = [(rng.choice(cues), " ".join(words), kind)]
    for _ in range(rng.choice((0, 0, 1, 1, 2, 3, 8))):
        variant = rng.choice(
            (
                words[-1],
                words[-1],
                words[0],
                words[-1].upper(),
                words[-1].lower(),
                " ".join(words),
            )
        )
        mentions.append(
            (
                rng.choice(("{}", "{}", "{}", "{},", "{}.", "{}'s", "\n{}")),
                variant,
                kind,
            )
        )
    return mentions


def _generate_lowercase_mentions(
    rng: Random, cues: Sequence[str], kind: str | None
) -> list[_Mention]:
    punctuated_cues = [cue + suffix for cue in cues for suffix in ("", "", ",", ".")]
    return [
        (template, noun.lower(), kind)
        for template, noun, _ in _generate_proper_noun_mentions(
            rng, punctuated_cues, kind
        )
    ]


def _generate_secret_key(rng: Random) -> str:
    value = "".join(
        rng.choices(rng.choice(_ALPHABETS), k=rng.choice((7, 11, 15, 19, 31, 39, 63)))
    )
    return rng.choice(("", "", "", "sk-", "key_")) + value + rng.choice(string.digits)


def _generate_id_number(rng: Random) -> str:
    id_format = rng.choice(
        ("#######", "###-##-####", "X########", "#" * 12, "#" * 16, "XY" + "#" * 20)
    )
    return "".join(
        rng.choice(string.digits) if char == "#" else char for char in id_format
    )


def _generate_assignment_mentions(
    rng: Random, value: str, keywords: Sequence[str], kind: str | None
) -> list[_Mention]:
    mentions = [(rng.choice(keywords) + rng.choice(ASSIGNMENT_TEMPLATES), value, kind)]
    return mentions + [("{}", value, kind)] * rng.choice((0, 0, 1, 2))


def _generate_alphabetic_secret_mentions(rng: Random) -> list[_Mention]:
    """Generate an assignment of a letters-only secret, plus a negative example like "password reset" or "color: red"."""
    secret, non_secret = (
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 20)))
        for _ in range(2)
    )
    explicit_assignments = [
        assignment for assignment in ASSIGNMENT_TEMPLATES if assignment != " {}"
    ]
    negative_template = rng.choice(
        (
            rng.choice(SECRET_KEYWORDS) + " {}",
            rng.choice(NON_PII_KEYWORDS) + rng.choice(explicit_assignments),
        )
    )
    return [
        (
            rng.choice(SECRET_KEYWORDS) + rng.choice(explicit_assignments),
            secret,
            "secret",
        ),
        (negative_template, non_secret, None),
    ]


def _inject_mentions(
    rng: Random, base_text: str, mentions: list[_Mention], corpus_words: Sequence[str]
) -> tuple[str, list[Span]]:
    parts: list[_Mention] = [("{}", word, None) for word in base_text.split(" ")]
    for template, value, kind in mentions:
        # Append a filler word so that adjacent mentions do not merge.
        filler = "".join(rng.choices(string.ascii_lowercase, k=4))
        if corpus_words and value.islower():
            # The tagger needs real corpus words to learn where a lowercase name ends.
            filler = rng.choice(corpus_words)
        parts.insert(rng.randint(0, len(parts)), (f"{template} {filler}", value, kind))
    text, spans = "", []
    for template, value, kind in parts:
        prefix, suffix = template.split("{}")
        start = len(text) + len(prefix)
        if kind:
            spans.append(Span(kind, start, start + len(value)))
        text += f"{prefix}{value}{suffix} "
    return text, spans
