"""Tests that source mixing matches slot-by-slot earliest-deadline-first (EDF), within one block of the target weights."""

import heapq
import random
from collections import Counter

import pytest

from tests.llm.corpora import documents, make_edge_case_rows, collect_rows
from tickerloom.llm import mixing, spread
from tickerloom.llm.mixing import filter_to_mixture, mix_sources


def corpus(spark, sizes: dict, text: str = ""):
    return documents(
        spark,
        [
            {"source": source, "text": text}
            for source, size in sizes.items()
            for _ in range(size)
        ],
    )


def reference_schedule(weights: dict[str, int], sizes: dict[str, int]) -> list[str]:
    total_weight = sum(weights.values())
    schedule = []
    slot_counts = Counter()
    pending = sorted((0, source) for source in weights)
    ready = []
    while True:
        while pending and pending[0][0] <= len(schedule):
            _, source = heapq.heappop(pending)
            deadline = -(-(slot_counts[source] + 1) * total_weight // weights[source])
            heapq.heappush(ready, (deadline, -weights[source], source))
        *_, next_source = heapq.heappop(ready)
        if slot_counts[next_source] == sizes[next_source]:
            return schedule
        schedule.append(next_source)
        slot_counts[next_source] += 1
        heapq.heappush(
            pending,
            (
                slot_counts[next_source] * total_weight // weights[next_source],
                next_source,
            ),
        )


def in_mix(rows: list[dict]) -> list[dict]:
    return sorted(
        (row for row in rows if row["in_mix"]),
        key=lambda row: (row["slot"], row["offset"]),
    )


def assert_within_one_block(mix: list[dict]) -> None:
    """Assert each source stays within one block of its target. Its lag peaks just before its slots, its lead just after."""
    slot_counts = Counter()
    for slot, row in enumerate(mix):
        assert row["release"] <= row["slot"] == slot < row["deadline"]
        assert (
            row["weight"] * slot - 1
            < slot_counts[row["source"]]
            < row["weight"] * (slot + 1)
        )
        slot_counts[row["source"]] += 1
    assert all(
        abs(slot_counts[row["source"]] - row["weight"] * len(mix)) < 1 for row in mix
    )


def test_mix_follows_edf_schedule_until_a_source_is_exhausted(spark):
    # Sorting by deadline alone would let the high-weight source run several blocks ahead of the low-weight ones.
    weights = {"a": 23, "b": 1, "c": 1, "d": 1, "e": 2, "f": 3}
    sizes = {"a": 200, "b": 7, "c": 30, "d": 9, "e": 30, "f": 40}
    rows = collect_rows(mix_sources(corpus(spark, sizes | {"unwanted": 3}), weights))
    assert [row["source"] for row in in_mix(rows)] == reference_schedule(weights, sizes)
    assert_within_one_block(in_mix(rows))
    assert len(rows) == sum(sizes.values()) + 3
    assert {
        (row["slot"], row["weight"]) for row in rows if row["source"] == "unwanted"
    } == {(None, 0)}


def test_default_weights_downsample_only_the_dominant_source(spark):
    sizes = {"hot": 400, "a": 100, None: 100, "b": 100} | {
        f"tiny {i}": 1 for i in range(100)
    }
    mix = in_mix(collect_rows(mix_sources(corpus(spark, sizes), max_share=0.25)))
    # The dominant source still gets the first slot of the period in which the others are exhausted.
    assert Counter(row["source"] for row in mix) == sizes | {"hot": 201}
    assert_within_one_block(mix)
    filtered_rows = collect_rows(
        filter_to_mixture(corpus(spark, sizes), max_share=0.25)
    )
    assert sorted(row["doc_id"] for row in filtered_rows) == sorted(
        row["doc_id"] for row in mix
    )


def test_many_unequal_sources_fill_their_quotas(spark):
    sizes = {"hot": 5000} | {f"source {i:02}": 7 + 5 * i for i in range(60)}
    capped_sizes = sizes | {"hot": int(0.15 * sum(sizes.values()))}
    mix = in_mix(collect_rows(mix_sources(corpus(spark, sizes))))
    assert Counter(row["source"] for row in mix) >= Counter(capped_sizes)
    assert [row["source"] for row in mix] == reference_schedule(capped_sizes, sizes)
    assert_within_one_block(mix)


@pytest.mark.parametrize(
    "weights",
    [
        {"a": 5003, "b": 2999, "c": 701, "d": 11, "e": 3, "f": 2, "g": 1},
        {
            "a": 3 * 10**15 + 1,
            "b": 2 * 10**15,
            "c": 10**15 + 7,
            "d": 10**13,
            "e": 10**12,
        },
    ],
)
def test_explicit_weights_are_exact_for_long_periods(spark, weights):
    sizes = {
        source: 1 + 9000 * weight // sum(weights.values())
        for source, weight in weights.items()
    }
    mix = in_mix(collect_rows(mix_sources(corpus(spark, sizes), weights)))
    assert [row["source"] for row in mix] == reference_schedule(weights, sizes)


def test_supports_block_size_in_bytes_and_ignores_weights_of_missing_sources(spark):
    docs_df = documents(
        spark,
        [{"source": "long", "text": "x" * 50}] * 40
        + [{"source": None, "text": "x" * 10}] * 100,
    )
    mix = in_mix(
        collect_rows(
            mix_sources(
                docs_df,
                {"long": 0.2, None: 0.2, "absent": 0.6},
                size="length(text)",
                block_size=100,
            )
        )
    )
    assert Counter(row["source"] for row in mix) == {"long": 20, None: 100}
    assert [row["source"] for row in mix[:24]] == ([None] * 10 + ["long"] * 2) * 2


def test_edge_case_rows_get_unique_slots(spark):
    rows = collect_rows(
        mix_sources(documents(spark, make_edge_case_rows()), max_share=1)
    )
    assert [row["slot"] for row in in_mix(rows)] == list(
        range(len(make_edge_case_rows()))
    )


def test_empty_input_returns_empty_schedule(spark):
    assert mix_sources(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "weights", [{}, {"a": 0}, {"a": -1, "b": 2}, {"a": float("nan")}]
)
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        mix_sources(documents(spark, []), weights)


def test_preserves_weights_of_thousands_of_small_sources_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(spread, "MAX_BROADCAST_ROWS", 0)
    sizes = {f"large {i}": 3000 + i // 2 for i in range(10)}
    sizes |= {f"small {i}": 8 for i in range(500)} | {
        f"single {i}": 1 for i in range(6000)
    }
    mix = in_mix(collect_rows(mix_sources(corpus(spark, sizes))))
    assert [row["source"] for row in mix] == reference_schedule(sizes, sizes)
    assert {row["source"]: row["weight"] for row in mix} == {
        source: size / len(mix) for source, size in sizes.items()
    }
    assert_within_one_block(mix)


@pytest.mark.parametrize("seed", range(2))
def test_equal_weight_sources_keep_round_robin_order_across_short_segments(
    spark, monkeypatch, seed
):
    monkeypatch.setattr(mixing, "_MIN_STRETCH", 1)
    monkeypatch.setattr(mixing, "_STRETCHES_PER_ROW", 7)
    rng = random.Random(seed)
    quotas = rng.sample(range(1, 30), 7)
    weights = {"heavy": 700} | {f"source {i}": rng.choice(quotas) for i in range(150)}
    sizes = {source: 2 * weight + 1 for source, weight in weights.items()}
    mix = in_mix(collect_rows(mix_sources(corpus(spark, sizes), weights)))
    assert [row["source"] for row in mix] == reference_schedule(weights, sizes)
