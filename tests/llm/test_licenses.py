"""Tests that license detection matches a word-by-word scan and tolerates edits outside the license identifier."""

import random
import re
from itertools import combinations

import pytest

from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    collect_rows,
)
from tickerloom.llm.licenses import NOTICES, find_licenses


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def test_exact_matches_agree_with_word_by_word_scan(spark):
    rng = random.Random(0)
    fragments = [
        *NOTICES,
        "CC",
        "by",
        "NC",
        "under the",
        "MIT",
        "thunder",
        "license",
        "é",
        "20",
        "\U0001f600",
        "ha ha",
    ]
    separators = [" ", " ", "-", "\n", ", ", "_", "", " "]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(30))
        for _ in range(150)
    ]
    notices = NOTICES | {"ha ha ha": "overlaps itself"}
    for doc_id, row in collect_by_id(
        find_licenses(documents(spark, [*texts]), notices)
    ).items():
        words = words_of(texts[doc_id])
        expected = {
            (pos, notice)
            for pos in range(len(words))
            for notice in notices
            if words[pos:][: notice.count(" ") + 1] == notice.split()
        }
        exact_matches = [match for match in row["matches"] if match["edits"] == 0]
        assert row["n_words"] == len(words)
        assert [(match["word"], match["notice"]) for match in exact_matches] == sorted(
            expected
        )
        assert all(
            words_of(texts[doc_id][m["start"] : m["end"]]) == m["notice"].split()
            for m in exact_matches
        )


def test_detects_notice_with_two_edits_outside_license_identifier(spark):
    def apply_edit(text: str, pos: int, edit_type: int) -> str:
        return text[:pos] + ("x", "x" + text[pos], "")[edit_type] + text[pos + 1 :]

    # The misspellings are synthetic test data.
    notice = "under the mit license"
    identifier_span = range(notice.index(" mit "), notice.index("license"))
    pairs = combinations(
        (pos for pos in range(len(notice)) if pos not in identifier_span), 2
    )
    texts = [
        apply_edit(apply_edit(notice, second, second % 3), first, (first + second) % 3)
        for first, second in pairs
    ]
    for row in collect_rows(
        find_licenses(
            documents(spark, [*texts, *(f"é released {text}. Yes" for text in texts)])
        )
    ):
        assert [(match["label"], match["edits"] <= 2) for match in row["matches"]] == [
            ("mit", True)
        ]


def min_substring_edit_distance(notice: str, text: str) -> int:
    """Return the minimum edit distance between the notice and any substring of the text, using dynamic programming."""
    row = [0] * (len(text) + 1)
    for i, notice_char in enumerate(notice, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (notice_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def test_fuzzy_matches_agree_with_reference_edit_distance(spark):
    rng = random.Random(1)
    notice = "permission is hereby granted free of charge"
    texts = []
    for _ in range(300):
        chars = list(f"and so {notice} to all")
        for pos in rng.choices(range(len(notice)), k=rng.randrange(7)):
            chars[pos : pos + rng.randrange(2)] = rng.choice(["", "e", "x", " "])
        texts.append("".join(chars))
    rows_by_id = collect_by_id(find_licenses(documents(spark, texts)))
    distances = [
        min_substring_edit_distance(f" {notice} ", f" {' '.join(words_of(text))} ")
        for text in texts
    ]
    assert set(distances) >= set(range(6))
    for doc_id, distance in enumerate(distances):
        assert [match["edits"] for match in rows_by_id[doc_id]["matches"]] == [
            distance
        ] * (distance <= 3)


def test_fuzzy_matching_does_not_confuse_short_license_identifiers(spark):
    expected = {
        "CC BY-ND 4.0": ["cc-by-nd"],
        "CC BY-NC-SA": ["cc-by-nc", "cc-by-nc-sa"],
        "under the MPL license": ["mpl"],
        "under the MIT Licence": ["mit"],
        **dict.fromkeys(
            (
                "cc by no means",
                "cc by Sam",
                "under the old license",
                "under the limit license",
            ),
            [],
        ),
    }
    rows_by_id = collect_by_id(find_licenses(documents(spark, expected)))
    assert {
        text: [match["label"] for match in rows_by_id[i]["matches"]]
        for i, text in enumerate(expected)
    } == expected


def test_overlapping_matches_break_ties_by_position_then_notice(spark):
    notices = {
        "middle ending": "later",
        "opening middle": "earlier",
        "some terms here": "b",
        "some term there": "a",
    }
    rows_by_id = collect_by_id(
        find_licenses(
            documents(spark, ["opening muddle ending", "some term here"]), notices
        )
    )
    assert [
        [(m["label"], m["edits"]) for m in rows_by_id[i]["matches"]] for i in (0, 1)
    ] == [[("earlier", 1)], [("a", 1)]]


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        "Déjà vu: Released UNDER the MIT Licence!",
        "Apache License, Version 1.1 or under the BSD license",
        "the GNU Lesser General Public License",
        "word " * 300_000 + "Al rights reserved",
    ]
    return collect_rows(
        find_licenses(documents(spark, [*texts, *make_edge_case_rows()])).orderBy(
            "doc_id"
        )
    )


def test_fuzzy_match_reports_span_and_score(examples):
    (match,) = examples[-4]["matches"]
    assert (match["word"], match["start"], match["end"], match["found"]) == (
        3,
        18,
        39,
        "UNDER the MIT Licence",
    )
    assert (match["edits"], match["score"]) == (1, pytest.approx(22 / 23))


def test_other_versions_and_licenses_are_not_treated_as_misspellings(examples):
    assert [
        [match["label"] for match in row["matches"]] for row in examples[-3:-1]
    ] == [["bsd"], ["lgpl"]]


def test_detects_notice_at_end_of_long_text(examples):
    assert [(match["label"], match["word"]) for match in examples[-1]["matches"]] == [
        ("all-rights-reserved", 300_000)
    ]


def test_handles_edge_case_rows_and_empty_input(spark, examples):
    expected = sorted(len(words_of(row["text"])) for row in make_edge_case_rows())
    assert sorted(row["n_words"] for row in examples[:-4]) == expected
    assert not any(row["matches"] for row in examples[:-4])
    assert find_licenses(documents(spark, [])).isEmpty()
