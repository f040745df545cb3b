"""Tests that repeated-span removal matches brute-force n-gram counting, regardless of block and page boundaries."""

import random
import re
from collections import Counter
from itertools import groupby

import pytest

from tests.llm.corpora import (
    collect_by_id,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_words,
    collect_rows,
    make_documents_table,
)
from tickerloom.llm.repeats import remove_repeats

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_remove_repeats(rows: list, min_words: int) -> Counter:
    tokenized_docs = [
        (row["doc_id"], tuple(re.findall(WORD_PATTERN, row["text"] or "")))
        for row in make_documents_table(rows).to_pylist()
    ]
    ngram_counts = Counter(
        words[pos : pos + min_words]
        for _, words in tokenized_docs
        for pos in range(len(words) - min_words + 1)
    )
    results = Counter()
    for doc_id, words in tokenized_docs:
        removed = {
            pos + i
            for pos in range(len(words))
            if ngram_counts[words[pos : pos + min_words]] > 1
            for i in range(min_words)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        remaining_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed
        )
        results[
            doc_id,
            len(words),
            len(removed),
            tuple((run[0], run[-1] + 1) for run in runs),
            remaining_words,
        ] += 1
    return results


def run_remove_repeats(spark, rows: list, **options) -> Counter:
    def to_result_tuple(row: dict) -> tuple:
        spans = tuple((span["start"], span["end"]) for span in row["spans"])
        return (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            spans,
            tuple(re.findall(WORD_PATTERN, row["text"])),
        )

    return Counter(
        map(
            to_result_tuple,
            collect_rows(remove_repeats(documents(spark, rows), **options)),
        )
    )


@pytest.mark.parametrize(
    "division", [{}, {"page_bytes": 50_000, "bucket_entries": 400}]
)
def test_repeats_near_min_length_match_reference_at_every_offset(spark, division):
    rng, rows = random.Random(0), []
    for length in (17, 18, 34, 35, 36, 53, 90):
        for offset in range(19):
            passage = generate_words(rng, length)
            rows += [
                generate_words(rng, offset) + passage + generate_words(rng, 9),
                generate_words(rng, rng.randrange(40)) + passage,
            ]
    base_doc = generate_words(rng, 300)
    repeated_passage = generate_words(rng, 40)
    rows += [
        base_doc,
        replace_random_words(rng, base_doc, 5),
        base_doc[:20],
        base_doc[20:40],
        repeated_passage + generate_words(rng, 7) + repeated_passage,
    ]
    rows += [
        ["la"] * 35,
        ["na"] * 36,
        ["tick", "tock"] * 19,
        [word.upper() for word in repeated_passage],
        *make_edge_case_rows(),
    ]
    rows.append(make_edge_case_rows()[3]["text"].split()[-50:])
    assert run_remove_repeats(spark, rows, **division) == reference_remove_repeats(
        rows, 35
    )


@pytest.mark.parametrize("min_words", [1, 2, 9, 12])
def test_matches_reference_on_two_word_vocabulary(spark, min_words):
    rng = random.Random(min_words)
    rows = [rng.choices("ab", k=rng.randrange(40)) for _ in range(60)] + ["only once"]
    assert run_remove_repeats(
        spark, rows, min_words=min_words
    ) == reference_remove_repeats(rows, min_words)


def test_partial_matches_from_different_documents_are_not_merged(spark):
    left, anchor, right = (
        [f"{prefix}{i}" for i in range(size)]
        for prefix, size in (("l", 10), ("a", 18), ("r", 10))
    )
    rows = [
        ["x"] * 8 + left + anchor + right,
        left + anchor + ["y"] * 10,
        ["z"] * 10 + anchor + right,
    ]
    assert {row[2] for row in run_remove_repeats(spark, rows)} == {0}


def test_removes_all_copies_of_frequent_passage_and_preserves_whitespace(spark):
    passage = " ".join(generate_words(random.Random(1), 60))
    rows = [f"Title {i}\n\n{passage if i % 3 == 0 else i}\tend{i}" for i in range(3000)]
    result_df = remove_repeats(documents(spark, rows))
    rows_by_id = collect_by_id(result_df)
    assert all(
        rows_by_id[i]["text"] == text.replace(passage, "")
        for i, text in enumerate(rows)
    )
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert len(re.findall(r"ReusedExchange \[doc_id#\w+, text#", final_plan)) == 2


def test_handles_empty_input_and_rejects_invalid_min_words(spark):
    assert not run_remove_repeats(spark, [])
    with pytest.raises(ValueError, match="at least 1"):
        run_remove_repeats(spark, [], min_words=0)
