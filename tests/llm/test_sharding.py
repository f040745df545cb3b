"""Tests that shards are contiguous, co-locate duplicates and match the minimum capacity found by dynamic programming."""

import random
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate

import pytest

from tests.llm.corpora import documents, make_edge_case_rows, collect_rows
from tickerloom.llm.sharding import assign_shards


def min_shard_capacity(sizes: list[int], n_shards: int) -> int:
    prefix_sums = list(accumulate(sizes, initial=0))

    @cache
    def min_capacity(end: int, remaining_shards: int) -> int:
        if remaining_shards == 1:
            return prefix_sums[end]
        return min(
            max(
                min_capacity(split, remaining_shards - 1),
                prefix_sums[end] - prefix_sums[split],
            )
            for split in range(end + 1)
        )

    return min_capacity(len(sizes), n_shards)


def in_order(rows: list[dict]) -> list[dict]:
    sorted_rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    counts = Counter(row["shard"] for row in sorted_rows)
    assert [row["slot"] for row in sorted_rows] == [
        slot for count in counts.values() for slot in range(count)
    ]
    return sorted_rows


@pytest.mark.parametrize(("copies", "detail"), [(0, 2048), (3, 1), (100, 16)])
def test_minimizes_largest_shard_size(spark, copies, detail):
    rng = random.Random(copies)
    texts = [f"{i}é" + "x" * int(rng.paretovariate(1.2) * 20) for i in range(200)] + [
        "copy" * 20
    ] * copies
    rng.shuffle(texts)
    rows = in_order(
        collect_rows(assign_shards(documents(spark, texts), 7, detail=detail))
    )

    expected = sorted(
        range(len(texts)), key=lambda doc_id: (texts.index(texts[doc_id]), doc_id)
    )
    assert [row["doc_id"] for row in rows] == expected
    assert len({(texts[row["doc_id"]], row["shard"]) for row in rows}) == len(
        set(texts)
    )
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row["shard"]] += row["size"]
    group_sizes = [
        count * (len(text.encode()) + 1) for text, count in Counter(texts).items()
    ]
    assert (
        max(shard_sizes.values())
        == rows[0]["capacity"]
        == min_shard_capacity(group_sizes, 7)
    )
    assert list(shard_sizes) == list(range(7))


def test_assigns_all_edge_case_rows_and_leaves_extra_shards_empty(spark):
    rows = in_order(
        collect_rows(
            assign_shards(
                documents(spark, make_edge_case_rows()), 16, order="-length(text)"
            )
        )
    )
    contents = [
        (row["doc_id"], (row["text"] or "").encode()) for row in make_edge_case_rows()
    ]
    expected = Counter(
        (doc_id, len(content) + 1, zlib.crc32(content)) for doc_id, content in contents
    )
    assert (
        Counter((row["doc_id"], row["size"], row["text_crc32"]) for row in rows)
        == expected
    )
    assert [(row["doc_id"], row["shard"]) for row in rows[:5]] == [
        (-1, 0),
        (-2, 0),
        (-4, 1),
        (-5, 2),
        (-5, 2),
    ]
    assert {row["shard"] for row in rows} == set(range(8))


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 4).isEmpty()
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(documents(spark, []), 0)
