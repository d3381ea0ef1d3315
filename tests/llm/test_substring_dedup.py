"""Tests for substring deduplication against brute-force results, using synthetic text."""

import pytest

from landfall.llm.substring_dedup import remove_repeated_passages, tune_bands
from tests.llm.prose import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    replace_random_words,
    split_normalized_words,
    generate_text,
    shingles,
    collect_concurrently,
    brute_force_components,
)
from tests.tables import make_dataframe

PARAGRAPH = generate_text("paragraph", 200)
QUOTE = generate_text("quote", 50)
MULTILINE_TEXT = "\n".join(generate_text(f"verse {line}", 12) for line in range(6))
# The edits leave no 50-word span intact, so only paragraph-level MinHash can detect this duplicate.
EDITED_PARAGRAPH = " ".join(
    "edit" if i % 45 == 40 else w for i, w in enumerate(PARAGRAPH.split())
)

# (input text, expected output) pairs. An expected value of None means the text is unchanged.
CASES = [
    (
        f"Title\n{PARAGRAPH}\n{QUOTE} {generate_text('comment', 40)}\n{MULTILINE_TEXT}",
        None,
    ),
    (f"Über\n{PARAGRAPH.replace('a', 'A')}\nend", "Über\nend"),
    (f"first\n{EDITED_PARAGRAPH}\nlast", "first\nlast"),
    (f"she said {QUOTE} and left", "she said and left"),
    (
        f"{generate_text('lead', 40)} {QUOTE}\nnext line",
        f"{generate_text('lead', 40)}\nnext line",
    ),
    (f"{generate_text('only', 40)} {generate_text('quote', 49)} forty-nine", None),
    ("ham " * 99, None),
    ("egg " * 100, " ".join(["egg"] * 50)),
    (f"{MULTILINE_TEXT}\nsigned", "signed"),
    (f" {PARAGRAPH}\n", ""),
    (
        f"{generate_text('twice', 60)}\nagain\n{generate_text('twice', 60)}",
        f"{generate_text('twice', 60)}\nagain",
    ),
    *[("Home | About | Contact", None)] * 3,
    *((text, None) for text in EDGE_CASE_TEXTS),
]

TEXTS = [
    *(text for text, _ in CASES),
    f"{generate_text('long', 20_000)} {QUOTE} {generate_text('longer', 20_000)}",
    "spam " * 300,
    *(
        f"{generate_text(n, 20)}\n{replace_random_words(generate_text('notice', 150), n, n % 4)}"
        for n in range(90)
    ),
    *(replace_random_words(generate_text("far", 60), n, 12) for n in range(10)),
]

NAME_COLLISION_SCHEMA = (
    "doc_id bigint, text string, number string, row int, removed_words string"
)
EDGE_CASE_ROWS = [
    (None, QUOTE, "a", 1, "old"),
    (1, QUOTE, "b", 1, "old"),
    (1, QUOTE, "c", 1, "old"),
    (2, f"one\n{QUOTE}", "d", None, "old"),
    (2, f"{QUOTE}\ntwo", "e", 1, "old"),
    (2, f"{QUOTE}\ntwo", "f", 1, None),
]


@pytest.fixture(scope="module")
def results(spark, strained):
    rows = list(enumerate(TEXTS))
    return collect_concurrently(
        spark,
        usual=lambda: remove_repeated_passages(
            make_dataframe(spark, DOCUMENT_SCHEMA, rows)
        ),
        strained=lambda: remove_repeated_passages(
            make_dataframe(strained, DOCUMENT_SCHEMA, rows[::-1])
        ),
        odd=lambda: remove_repeated_passages(
            make_dataframe(spark, NAME_COLLISION_SCHEMA, EDGE_CASE_ROWS)
        ),
        wordless=lambda: remove_repeated_passages(
            make_dataframe(spark, DOCUMENT_SCHEMA, [(1, ""), (2, " ")])
        ),
        empty=lambda: remove_repeated_passages(
            make_dataframe(spark, DOCUMENT_SCHEMA, [])
        ),
    )


def compute_expected_remaining_words() -> list[list[bytes]]:
    removed_positions = set()
    paragraphs = {}
    first_seen = {}
    for doc_id, text in enumerate(TEXTS):
        words, start = split_normalized_words(text), 0
        for line in (text or "").split("\n"):
            if (word_count := len(split_normalized_words(line))) >= 50:
                paragraphs[doc_id, start, start + word_count] = shingles(line)
            start += word_count
        for start in range(len(words) - 49):
            if first_seen.setdefault(
                tuple(words[start : start + 50]), (doc_id, start)
            ) <= (doc_id, start - 50):
                removed_positions.update((doc_id, i) for i in range(start, start + 50))

    def are_similar(a, b):
        overlap = len(paragraphs[a] & paragraphs[b])
        return 4 * overlap >= 3 * (len(paragraphs[a]) + len(paragraphs[b]) - overlap)

    for (doc_id, start, end), canonical_span in brute_force_components(
        paragraphs, are_similar
    ).items():
        if (doc_id, start, end) != canonical_span:
            removed_positions.update((doc_id, i) for i in range(start, end))
    indexed_docs = (
        (doc_id, enumerate(split_normalized_words(text)))
        for doc_id, text in enumerate(TEXTS)
    )
    return [
        [word for i, word in words if (doc_id, i) not in removed_positions]
        for doc_id, words in indexed_docs
    ]


@pytest.mark.parametrize("run", ["usual", "strained"])
def test_remaining_words_match_brute_force(results, run):
    assert [
        split_normalized_words(row.text) for row in sorted(results[run])
    ] == compute_expected_remaining_words()


def test_preserves_first_occurrences_unique_text_and_line_breaks(results):
    expected = [text if remaining is None else remaining for text, remaining in CASES]
    assert [row.text for row in sorted(results["usual"])[: len(CASES)]] == expected


def test_removed_spans_and_word_counts_are_consistent_with_output(results):
    for row, text in zip(sorted(results["usual"]), TEXTS):
        assert row.removed_words == len(split_normalized_words(text)) - len(
            split_normalized_words(row.text)
        )
        for start, end in reversed(row.removed_spans):
            text = text[:start] + text[end:]
        assert text == row.text


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(results):
    assert sorted(
        (row.number, row.text, row.removed_words) for row in results["odd"]
    ) == [
        *((number, QUOTE, 0) for number in "abc"),
        ("d", "one", 50),
        *((number, "two", 50) for number in "ef"),
    ]


def test_handles_empty_input_and_blank_text(results):
    assert results["empty"] == []
    assert sorted(map(tuple, results["wordless"])) == [(1, "", 0, []), (2, " ", 0, [])]


@pytest.mark.parametrize("threshold", [0.5, 0.75, 0.9, 1])
def test_tune_bands_meets_target_recall_within_hash_budget(threshold):
    bands, rows_per_band = tune_bands(threshold, 0.995, 64)
    assert (
        bands * rows_per_band <= 64
        and 1 - (1 - threshold**rows_per_band) ** bands >= 0.995
    )
    with pytest.raises(ValueError):
        tune_bands(0.01, 0.995, 64)
