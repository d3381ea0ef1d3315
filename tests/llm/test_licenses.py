"""Tests for license scanning, using synthetic notices and a brute-force search over all spans."""

import random
import re

import pyarrow as pa
import pytest

from landfall.llm.license_templates import TEMPLATES
from landfall.llm.licenses import LicenseMatcher, run_scan_licenses, scan_licenses
from tests.llm.prose import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    read_sample_rows,
)
from tests.tables import make_dataframe

MIT = TEMPLATES["MIT"][0]
BSD = TEMPLATES["BSD-3-Clause"][0]

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}

# Synthetic texts paired with their expected license IDs.
CASES = [
    *(
        (f"{generate_text(1, 40)} {notice} {generate_text(2, 40)}", [name])
        for notice, name in NOTICES.items()
    ),
    ("# " + MIT.replace("\n", "\n# ").replace('"', "“").upper(), ["MIT"]),
    (replace_random_words(MIT, 0, 4), ["MIT"]),
    (replace_random_words(MIT, 0, 40), []),
    (MIT[: len(MIT) // 2], []),
    (
        f"All rights reserved.\n{BSD}",
        ["BSD-3-Clause", "LicenseRef-All-Rights-Reserved"],
    ),
    (TEMPLATES["BSD-2-Clause"][0], ["BSD-2-Clause"]),
    ("under the MIT Licence or under the ISC licence", ["ISC", "MIT"]),
    ("GNU Lesser General Public License, version 3", ["LGPL-3.0"]),
    (
        "under the Apache License, Version 1.1; she studied at MIT and all rights are hers",
        [],
    ),
    (f"{generate_text(3, 100_000)} {MIT}", ["MIT"]),
    *((text, []) for text in EDGE_CASE_TEXTS * 2),
]


def test_detects_expected_licenses_without_false_positives(spark):
    docs_df = make_dataframe(
        spark,
        "doc_id int, text string, dice string",
        [(None, t, "x") for t, _ in CASES],
    )
    actual = scan_licenses(docs_df).collect()
    assert [[match.license for match in row.matches] for row in actual] == [
        names for _, names in CASES
    ]
    assert [row.license for row in actual] == [
        names[0] if names else None for _, names in CASES
    ]
    assert actual[3].text[slice(*actual[3].matches[0][2:])] == "under the MIT License"
    assert actual[5].dice == 1 > actual[6].dice >= 0.9
    assert scan_licenses(docs_df.limit(0)).collect() == []


@pytest.mark.parametrize("threshold", [0.6, 0.8, 1.0])
def test_size_bounds_do_not_prune_spans_meeting_threshold(threshold):
    rng = random.Random(0)
    template = list("abcdefghij")
    template_bigrams = set(zip(template, template[1:]))
    texts = [
        [
            w
            for word in template * 2
            for w in rng.choice([[word]] * 9 + [[], [word, generate_text(n, 1)]])
        ]
        for n in range(150)
    ]
    matcher = LicenseMatcher({"X": [" ".join(template)]}, threshold)
    for text, matches in zip(
        texts, matcher.match(pa.array(map(" ".join, texts))).to_pylist()
    ):
        bigrams = list(zip(text, text[1:]))
        spans = [
            set(bigrams[start:end])
            for end in range(len(bigrams) + 1)
            for start in range(end)
        ]
        dice_scores = {
            2 * len(span & template_bigrams) / (len(span) + len(template_bigrams))
            for span in spans
        }
        assert bool(matches) == (max(dice_scores) >= threshold)
        assert {match["dice"] for match in matches} <= dice_scores


def test_detects_license_notices_in_sample_corpus(spark, sample_dir):
    matches_by_doc = {
        row.doc_id: row.matches
        for row in run_scan_licenses(spark, sample_dir()).collect()
    }
    for doc in read_sample_rows(sample_dir(), "documents"):
        names = {match.license for match in matches_by_doc[doc["doc_id"]]}
        assert names >= {
            name for notice, name in NOTICES.items() if notice in doc["text"]
        }
        assert not names or re.search("(?i)licen|reserved", doc["text"])
    assert any(matches_by_doc.values())
