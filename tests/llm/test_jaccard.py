"""Test that the Jaccard join's links and components match a brute-force comparison, regardless of partitioning."""

import random
import re
from itertools import combinations
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_words,
    collect_rows,
)
from tickerloom.llm import jaccard
from tickerloom.llm.components import connected_components
from tickerloom.llm.jaccard import jaccard_join
from tickerloom.llm.trie import WeightedSet, find_similar_sets


def extract_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_jaccard_join(
    texts: dict[int, str | None], width: int = 5, min_percent: int = 75
) -> list[dict]:
    shingle_sets = {
        doc_id: extract_shingles(text, width) for doc_id, text in sorted(texts.items())
    }
    components, link_counts = {
        doc_id: {doc_id} for doc_id in shingle_sets
    }, dict.fromkeys(shingle_sets, 0)
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= min_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            if components[a] is not components[b]:
                components |= dict.fromkeys(
                    merged := components[a] | components[b], merged
                )
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": min(components[doc_id]),
            "n_links": link_counts[doc_id],
        }
        for doc_id, shingles in shingle_sets.items()
    ]


def make_near_duplicate_corpus() -> list[str]:
    """Build a corpus with near-duplicate clusters on both sides of the similarity threshold.

    It also includes a chain of overlapping texts, shared passages, exact duplicates and short texts.
    """
    rng = random.Random(0)
    passage = generate_words(rng, 70)
    long_text = generate_words(rng, 400)
    template = generate_words(rng, 120)
    texts = [replace_random_words(rng, template, rng.randrange(5)) for _ in range(90)]
    texts += [long_text[start : start + 100] for start in range(0, 300, 9)]
    texts += [generate_words(rng, rng.randrange(30)) + passage for _ in range(60)]
    texts += [
        replace_random_words(rng, base, rng.randrange(3))
        for base in (generate_words(rng, 60) for _ in range(25))
        for _ in range(3)
    ]
    texts += [rng.choices("ab", k=rng.randrange(14)) for _ in range(80)] + [
        passage
    ] * 100
    rng.shuffle(texts)
    return [rng.choice(" \n\t").join(words).capitalize() for words in texts]


@settings(deadline=None)
@given(
    *[st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=1, max_size=12)] * 2,
    st.integers(1, 100),
)
def test_trie_search_matches_brute_force(indexed_sets, probe_sets, min_percent):
    def sum_weights(keys: set[int]) -> int:
        return sum(key % 3 + 1 for key in keys)

    def to_weighted_set(keys: set[int]) -> WeightedSet:
        return WeightedSet(
            sorted(keys),
            [sum_weights({key}) for key in sorted(keys)],
            sum_weights(keys) + min(keys) % 2,
        )

    actual = find_similar_sets(
        list(map(to_weighted_set, indexed_sets)),
        list(map(to_weighted_set, probe_sets)),
        min_percent,
    )
    assert sorted((index, probe) for index, matches in actual for probe in matches) == [
        (index, probe)
        for index, a in enumerate(indexed_sets)
        for probe, b in enumerate(probe_sets)
        if 100 * sum_weights(a & b)
        >= min_percent
        * (to_weighted_set(a).size + to_weighted_set(b).size - sum_weights(a & b))
    ]


@pytest.mark.parametrize(
    ("similarity", "division"),
    [
        ({}, {}),
        ({}, {"cell_sets": 8, "hot_sets": 40}),
        ({"width": 3, "min_percent": 50}, {"cell_sets": 30}),
    ],
)
def test_links_and_components_match_brute_force(
    spark, monkeypatch, similarity, division
):
    monkeypatch.setattr(
        jaccard, "_PARTIES_PER_BLOCK", division.get("cell_sets", 256) // 2
    )
    texts = make_near_duplicate_corpus()
    actual = jaccard_join(
        documents(spark, texts), count_links=True, **similarity, **division
    )
    assert collect_rows(actual.orderBy("doc_id")) == reference_jaccard_join(
        dict(enumerate(texts)), **similarity
    )


def test_skipping_link_counts_prunes_large_cluster_tiles_and_preserves_components(
    spark,
):
    rng = random.Random(3)
    template = generate_words(rng, 120)
    texts = make_near_duplicate_corpus() + [
        " ".join(replace_random_words(rng, template, num_edits))
        for num_edits in [1] * 400 + [3, 4, 5]
    ]
    with mock.patch.object(
        jaccard, "_join_tiles", wraps=jaccard._join_tiles
    ) as join_tiles_spy:
        actual = jaccard_join(documents(spark, texts), count_links=False, cell_sets=8)
    expected = [
        (row["doc_id"], row["n_shingles"], row["component_id"])
        for row in reference_jaccard_join(dict(enumerate(texts)))
    ]
    assert [
        tuple(row.values()) for row in collect_rows(actual.orderBy("doc_id"))
    ] == expected
    # The large cluster alone fills about 90 cells, which gives about 4,000 cell pairs.
    assert sum(call.args[0].count() for call in join_tiles_spy.call_args_list) < 1500


def test_tile_count_scales_linearly_with_duplicate_cluster_size(spark):
    def count_tiles(num_docs: int) -> int:
        rng = random.Random(4)
        template = generate_words(rng, 150)
        near_duplicates = documents(
            spark, [replace_random_words(rng, template, 1) for _ in range(num_docs)]
        )
        with mock.patch.object(
            jaccard, "_join_tiles", wraps=jaccard._join_tiles
        ) as join_tiles_spy:
            assert {
                row["component_id"]
                for row in collect_rows(
                    jaccard_join(near_duplicates, cell_sets=32, hot_sets=100)
                )
            } == {0}
        return sum(call.args[0].count() for call in join_tiles_spy.call_args_list)

    assert count_tiles(2000) <= 4.5 * count_tiles(500)


def test_threshold_is_inclusive_and_edge_case_rows_are_handled(spark):
    long_near_duplicate = {
        "doc_id": 9,
        "text": make_edge_case_rows()[3]["text"] + " and one more",
    }
    rows = [
        "a b c d e f g",
        "A B C D E F G H",
        "c d e f g h",
        "É",
        "é",
        long_near_duplicate,
        *make_edge_case_rows(),
    ]
    joined = collect_rows(jaccard_join(documents(spark, rows), count_links=True))
    actual = [(row["doc_id"], row["component_id"], row["n_links"]) for row in joined]
    linked = [(0, 0, 1), (1, 0, 1), (9, -4, 1), (-4, -4, 1), (-5, -5, 1), (-5, -5, 1)]
    singletons = [
        (doc_id, doc_id, 0) for doc_id in (2, 3, 4, -1, -2, -3, -6, -6, None, -(2**63))
    ]
    assert sorted(actual, key=str) == sorted(linked + singletons, key=str)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()


def test_connected_components_maps_chain_and_hub_nodes_to_min_id(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 140)),
        (7, 7),
        (900, 900),
    ]
    roots = dict(
        connected_components(
            spark.createDataFrame(edges, "node long, root long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 140), 500], 100
    )
