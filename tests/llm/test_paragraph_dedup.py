from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest

from carestrata.llm.paragraph_dedup import (
    compute_band_keys,
    remove_repeated_paragraphs,
    tune_bands,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    are_similar,
    documents,
    replace_random_words,
    find_component_roots,
    generate_prose,
    get_shingles,
    tokenize,
)


def get_paragraph_spans(text: str | None) -> list[range]:
    """Return the word ranges of each long line, each run of short lines, and each group within a run."""
    spans, groups, start = set(), [], 0
    for size in [*(len(tokenize(line)) for line in (text or "").split("\n")), None]:
        line = range(start, start + (size or 0))
        start = line.stop
        if size is not None and size < 20:
            groups.append(
                range(groups.pop().start, line.stop)
                if groups and len(groups[-1]) < 20
                else line
            )
            continue
        if len(groups) > 1 and len(groups[-1]) < 20:
            groups[-2:] = [range(groups[-2].start, groups[-1].stop)]
        spans.update(
            [line, *groups, range(groups[0].start, groups[-1].stop)]
            if groups
            else [line]
        )
        groups = []
    return sorted(filter(None, spans), key=lambda span: (span.start, span.stop))


def find_removed_positions_brute_force(texts: list[str | None]) -> list[set[int]]:
    """Return the word positions that deduplication should remove from each text."""
    removed_by_doc = [set() for _ in texts]
    seen = set()
    paragraphs = []
    for removed, text in zip(removed_by_doc, texts):
        words = tokenize(text)
        for first_idx in range(len(words) - 49):
            if tuple(words[first_idx : first_idx + 50]) in seen:
                removed.update(range(first_idx, first_idx + 50))
            seen.add(tuple(words[first_idx : first_idx + 50]))
        for span in get_paragraph_spans(text):
            paragraph = words[span.start : span.stop]
            shingles = get_shingles(paragraph)
            if len(paragraph) < min(20, len(words)):
                shingles = {
                    (tuple(paragraph), shingle)
                    for shingle in get_shingles(words[: max(span.stop, 20)][-20:])
                }
            paragraphs.append((shingles, removed, span))
    for (_, removed, span), first_idx in zip(
        paragraphs,
        find_component_roots([paragraph[0] for paragraph in paragraphs], are_similar),
    ):
        if (
            paragraphs[first_idx][1] is not removed
            or paragraphs[first_idx][2].stop <= span.start
        ):
            removed.update(span)
    return removed_by_doc


def test_tuned_bands_have_high_recall_and_few_false_positives():
    banding = tune_bands(0.8, 0.998, 64)
    rng = np.random.default_rng(1)

    def measure_collision_rate(shift: int) -> float:
        elements = rng.integers(1 << 64, size=(4000, 100), dtype=np.uint64)
        offsets = np.arange(4001) * (100 - shift)
        a, b = (
            compute_band_keys(offsets, part.ravel(), banding)
            for part in (elements[:, shift:], elements[:, :-shift])
        )
        return (a == b).any(axis=1).mean()

    assert measure_collision_rate(shift=10) >= 0.995
    assert measure_collision_rate(shift=40) == pytest.approx(
        banding.recall(0.2), abs=0.01
    )
    with pytest.raises(ValueError, match="cannot reach"):
        tune_bands(0.1, 0.999, 8)


def test_dedup_of_similar_lines_and_repeated_passages_matches_brute_force(spark):
    rng = Random(2)
    paragraph = generate_prose(rng, 100)
    passage = generate_prose(rng, 51)
    footer = generate_prose(rng, 49)
    edit_chain = [generate_prose(rng, 70)]
    for _ in range(6):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    texts = [
        *EDGE_CASE_TEXTS,
        *edit_chain,
        paragraph.upper(),
        passage.replace(". ", ".\n"),
        generate_prose(rng, 40_000),
    ]
    texts += [
        f"{generate_prose(rng, 9)}\n{replace_random_words(rng, paragraph, rng.randint(1, 4))}"
        for _ in range(60)
    ]
    texts += [
        f"{generate_prose(rng, 70)} {passage} {generate_prose(rng, 70)}"
        for _ in range(10)
    ]
    texts += [f"{generate_prose(rng, 60)} n{i}\n{footer}" for i in range(3)] + [
        f"{generate_prose(rng, 55)}\n" * 2
    ]
    for max_line_words in (2, 12, 30, 45):
        multiline_text = "\n".join(
            generate_prose(rng, rng.randint(0, max_line_words)) for _ in range(30)
        )
        texts += [
            multiline_text,
            replace_random_words(rng, multiline_text, 2),
            f"{generate_prose(rng, 7)}\n{replace_random_words(rng, multiline_text, 4)}",
        ]
    rng.shuffle(texts)

    rows = [*enumerate(texts), (None, paragraph), (0, texts[0])]
    expected = dict(
        zip(
            [*range(len(texts)), None],
            find_removed_positions_brute_force([*texts, paragraph]),
        )
    )
    results = remove_repeated_paragraphs(documents(spark, rows), tile_sets=8).collect()
    assert len(results) == len(rows)
    for row in results:
        original, removed = dict(rows)[row.doc_id], expected[row.doc_id]
        assert {position for span in row.spans for position in range(*span)} == removed
        assert (row.n_words, row.n_removed_words) == (
            len(tokenize(original)),
            len(removed),
        )
        assert tokenize(row.text) == [
            word
            for position, word in enumerate(tokenize(original))
            if position not in removed
        ]
        assert removed or row.text == original


def test_removes_duplicate_short_line_blocks_and_keeps_new_short_lines(spark):
    rng = Random(3)
    medium_line, long_line, short_line, unique_line, other_line = (
        generate_prose(rng, size) for size in (20, 49, 6, 30, 30)
    )
    block_lines = [generate_prose(rng, 8) for _ in range(12)]
    # Edit the middle of the block so that no 50-word window is an exact duplicate.
    near_duplicate = [
        *block_lines[:6],
        f"changed {block_lines[6].partition(' ')[2]}",
        *block_lines[7:],
    ]
    mixed_text = "\n".join(generate_prose(rng, size) for size in (3, 21, 2, 20))
    unchanged = [
        f"Title\n{medium_line}\nEnd",
        long_line,
        short_line,
        "\n".join(block_lines),
        mixed_text,
        generate_prose(rng, 90).replace(" ", "\n"),
    ]
    unchanged += [f"{generate_prose(rng, 30)}\n{short_line}" for _ in range(2)]
    cases = [(text, text) for text in unchanged] + [
        ("\n".join(near_duplicate), ""),
        (mixed_text, ""),
        (short_line, ""),
        (f"Heading\n{medium_line}\nBye", "Heading\nBye"),
        (f"{unique_line}\n{long_line.rpartition(' ')[0]} changed", unique_line),
        ("\n".join([other_line, *block_lines[3:6]]), other_line),
        ("\n".join([block_lines[0]] * 6), "\n".join([block_lines[0]] * 3)),
    ]
    deduplicated_df = remove_repeated_paragraphs(
        documents(spark, enumerate(text for text, _ in cases))
    )
    assert [row.text for row in deduplicated_df.orderBy("doc_id").collect()] == [
        expected for _, expected in cases
    ]


def test_preserves_line_breaks(spark):
    def expand_pattern(pattern: str) -> str:
        """Expand each letter to 20 words and `*` to 50, using the symbol as the random seed."""
        return re.sub(
            r"\S",
            lambda match: generate_prose(
                Random(match[0]), 50 if match[0] == "*" else 20
            ),
            pattern,
        )

    cases = {
        "*": "*",
        "a\n*\nb": "a\nb",
        "c *\nd": "c\nd",
        "e\n* f": "e\nf",
        "g * h": "g h",
        "*\ni": "i",
        "j\n*": "j",
    }
    deduplicated_df = remove_repeated_paragraphs(
        documents(spark, enumerate(map(expand_pattern, [*cases, "*"])))
    )
    assert [row.text for row in deduplicated_df.orderBy("doc_id").collect()] == [
        *map(expand_pattern, cases.values()),
        "",
    ]


def test_empty_input(spark):
    assert remove_repeated_paragraphs(documents(spark, [])).count() == 0
