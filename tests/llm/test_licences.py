import random
import textwrap
from itertools import combinations

import pytest

from tallyhouse.llm.licence_templates import TEMPLATES
from tallyhouse.llm.licences import (
    MIN_DICE,
    LicenceMatcher,
    scan_licences,
    word_bigrams,
)
from tallyhouse.llm.queries import licence_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    records,
    load_sample_documents,
)

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3": "GPL-3.0-only",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "Released under the MIT License": "MIT",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
}
MATCHER = LicenceMatcher(TEMPLATES, MIN_DICE)


def dice(text_a: str, text_b: str) -> float:
    a, b = word_bigrams(text_a), word_bigrams(text_b)
    return 2 * (a & b).total() / (a.total() + b.total())


def test_identifies_each_template_in_source_comment():
    for licence, template_text in TEMPLATES:
        comment = textwrap.indent(
            textwrap.fill(template_text.upper(), 50, break_long_words=False), " * "
        )
        (match,) = MATCHER.find(
            f"/* İ Copyright 2031 Nobody\n{comment}\n */\n{generate_text(0, 300)}"
        )
        assert (match.licence, match.dice) == (licence, 1.0)


def test_small_edits_lower_score_and_unknown_licences_do_not_match():
    edited = (
        TEMPLATES[0][1]
        .replace("THE AUTHORS OR COPYRIGHT", "EXAMPLE LTD OR SHARE")
        .replace("free of charge, ", "")
    )
    (match,) = MATCHER.find(edited)
    assert (
        match.licence == "MIT"
        and MIN_DICE < match.dice == dice(edited, TEMPLATES[0][1]) < 1
    )
    assert (
        MATCHER.find(
            "Licensed under the Frobnicate License. He lost his driving license at MIT."
        )
        == []
    )


@pytest.mark.parametrize("min_dice", [0.5, 0.75, 1.0])
def test_length_filter_has_no_false_negatives(min_dice):
    rng = random.Random(1)
    for _ in range(400):
        template_text, *lines = (
            " ".join(rng.choices("abc", k=rng.randint(2, 7))) for _ in range(6)
        )
        passages = (
            "\n".join(lines[start:end])
            for start, end in combinations(range(len(lines) + 1), 2)
        )
        text = "\n".join(lines)
        matches = LicenceMatcher([("X", template_text)], min_dice).find(text)
        assert bool(matches) == any(
            dice(passage, template_text) >= min_dice for passage in passages
        )
        assert all(
            match.dice == dice(text[match.start : match.end], template_text) >= min_dice
            for match in matches
        )


def test_handles_edge_case_rows_and_finds_notice_at_end_of_long_text(spark):
    long_text = f"🫶 {generate_text(0, 100_000)}. This file is distributed under the MIT licence."
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, long_text)] * 2]
    scanned = records(scan_licences(documents(spark, rows)).sort("doc_id"))
    expected_match = {
        "licence": "MIT",
        "dice": 1.0,
        "start": long_text.index("This"),
        "end": len(long_text) - 1,
    }
    assert [row["licences"] for row in scanned] == [[expected_match]] * 2 + [[]] * len(
        EDGE_CASE_TEXTS
    )
    assert records(scan_licences(documents(spark, []))) == []


def test_breaks_ties_alphabetically_by_licence_id():
    (match,) = LicenceMatcher(
        [("B", "do as you like"), ("A", "do as you like")], 0.9
    ).find("Do as you like!")
    assert match.licence == "A"


def test_report_matches_notices_in_sample_data(spark, sample_dir):
    docs = load_sample_documents(sample_dir)
    report = records(licence_report(spark, sample_dir))
    assert len(report) == len(docs) and {row["licence"] for row in report} == {
        None,
        *NOTICES.values(),
    }
    for row in report:
        text = docs[row["doc_id"]]["text"]
        expected = {licence for notice, licence in NOTICES.items() if notice in text}
        assert {
            span.split(":")[0] for span in row["spans"].split(",") if span
        } == expected
