"""Test word hashing, prefix sums, group leaders and array sums."""

import random
import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import collect_rows
from tickerloom.llm import spread
from tickerloom.llm.sums import sum_partition_arrays
from tickerloom.llm.words import (
    SPLIT_ON_WHITESPACE,
    Vocabulary,
    Words,
    iter_text_chunks,
)


@settings(deadline=None)
@given(
    st.lists(
        st.text(st.sampled_from(["a", "b", "é", "\0", " ", "\n"]), max_size=60)
        | st.just("ab" * 40),
        min_size=1,
    )
)
def test_words_in_sliced_array_map_one_to_one_to_hashes(texts):
    words = Words.split(
        pa.array(["skipped", *texts, "skipped"]).slice(1, len(texts)),
        SPLIT_ON_WHITESPACE,
    )
    expected = [re.findall(r"[^ \n]+", text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    pairs = set(
        zip(
            (word for text in expected for word in text),
            words.hashes().tolist(),
            strict=True,
        )
    )
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_plain_words_ignore_case_and_typographic_punctuation():
    hashes = (
        Words.plain(pa.array(["“ÉCOLE”—«Two» three!", "école two three"]))
        .hashes()
        .tolist()
    )
    assert hashes[:3] == hashes[3:]


def test_plain_words_split_unspaced_scripts_into_characters():
    words = Words.plain(pa.array(["中文，abc字。ไทย \U00020001x 한국어"]))
    expected = ["中", "文", "abc", "字", "ไ", "ท", "ย", "\U00020001", "x", "한국어"]
    assert [
        word.decode() for word in words.contents(np.arange(len(words.starts)))
    ] == expected


def test_chunks_preserve_row_boundaries_and_order():
    texts = ["", "a" * 25, "", "b", "c" * 9, "d" * 3]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_text_chunks([pa.record_batch({"text": texts})], 10)
    ]
    assert len(chunks) > 2 and sum(chunks, []) == texts


def test_vocabulary_lookup_matches_only_known_hashes():
    matched_indices, positions = Vocabulary(np.array([2**63, 5], np.uint64)).find(
        np.array([6, 2**63, 5, 2**63 + 1], np.uint64)
    )
    assert (matched_indices.tolist(), positions.tolist()) == ([1, 2], [1, 0])


@pytest.fixture(scope="module")
def many_tasks(spark):
    """Return a session with AQE partition coalescing disabled, so small shuffles still run as multiple tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def test_prefix_sums_carry_across_range_partitions(many_tasks):
    rng = random.Random(0)
    rows = [(rng.choice("aaaabc"), index, rng.randrange(5)) for index in range(500)]
    df = many_tasks.createDataFrame(rows, "lane string, at int, size int")
    prefix_sums = collect_rows(
        spread.with_exclusive_prefix_sums(
            df, ["at"], ["lane"], start="size", rank="1"
        ).orderBy("at")
    )
    for group_key in "abc":
        starts = list(
            accumulate((size for key, _, size in rows if key == group_key), initial=0)
        )[:-1]
        assert [
            (row["rank"], row["start"])
            for row in prefix_sums
            if row["lane"] == group_key
        ] == list(enumerate(starts))


def test_group_leader_spreads_skewed_key_across_partitions(many_tasks):
    df = many_tasks.range(3000).selectExpr("id", "IF(id % 3 = 1, -1, id) AS key")
    hot_key_rows = (
        spread.with_group_leader(df, "key", "id")
        .selectExpr("*", "spark_partition_id() AS task")
        .filter("key = -1")
    )
    partition_counts = collect_rows(
        hot_key_rows.groupBy("leader", "group_rows", "task").count()
    )
    assert {(row["leader"], row["group_rows"]) for row in partition_counts} == {
        (1, 1000)
    }
    assert max(row["count"] for row in partition_counts) < 500


def test_anti_join_broadcasts_rejected_ids_only_within_row_limit(spark, monkeypatch):
    docs = spark.range(10).toDF("doc_id")
    rejected_ids = spark.range(4).toDF("doc_id")
    for limit, join_strategy in ((4, "BroadcastHashJoin"), (3, "SortMergeJoin")):
        monkeypatch.setattr(spread, "MAX_BROADCAST_ROWS", limit)
        filtered_docs = spread.without(docs, rejected_ids)
        assert (
            join_strategy
            in filtered_docs._jdf.queryExecution().executedPlan().toString()
        )
        assert sorted(row["doc_id"] for row in collect_rows(filtered_docs)) == list(
            range(4, 10)
        )


def test_arrays_are_summed_over_partitions_and_slices(spark):
    def update_counts(counts, batches):
        for batch in batches:
            counts[batch["id"].to_numpy() % 2, batch["id"].to_numpy() * 100] += 1
            counts[1, -1] += batch.num_rows

    total = sum_partition_arrays(
        spark.range(300, numPartitions=3), (2, 40_000), update_counts
    )
    assert (total.sum(), total[1, -1], total[1, 29_900]) == (600, 300, 1)
