"""Tests that lexical search matches brute-force scoring of every query-document pair, regardless of sketch size."""

import random
import re
from collections import Counter, defaultdict
from math import floor, log

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_words,
    collect_rows,
    make_documents_table,
)
from tickerloom.llm.lexical_search import (
    TopKCollector,
    QueryBatch,
    RankingConfig,
    SketchIndex,
    TermCounts,
    rank_documents,
)
from tickerloom.llm.words import counts_to_offsets


def extract_terms(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercased)


def reference_ranking(
    rows: list, queries: list[tuple], config: RankingConfig
) -> Counter:
    corpus = [
        (row["doc_id"], Counter(extract_terms(row["text"])))
        for row in make_documents_table(rows).to_pylist()
    ]
    n_docs = sum(bool(counts) for _, counts in corpus)
    total_terms = sum(counts.total() for _, counts in corpus)
    doc_freqs = Counter(term for _, counts in corpus for term in counts)
    query_terms = defaultdict(set)
    for item_id, text in queries:
        query_terms[item_id].update(extract_terms(text))

    def bm25_score(terms: set[str], counts: Counter) -> int:
        length_norm = (
            100
            - config.b_percent
            + config.b_percent * counts.total() * n_docs // total_terms
        )
        return sum(
            floor(1000 * log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (
                10**9
                * counts[term]
                // (1000 * counts[term] + config.k1_tenths * length_norm)
            )
            for term in terms & counts.keys()
        )

    ranked = Counter()
    for item_id, terms in query_terms.items():
        scores = sorted(
            (-bm25_score(terms, counts), doc_id)
            for doc_id, counts in corpus
            if doc_id is not None
        )
        ranked.update(
            (item_id, rank, doc_id, -s)
            for rank, (s, doc_id) in enumerate(scores[: config.top], 1)
            if s
        )
    return ranked


def run_search(
    spark, rows: list, queries: list[tuple], config: RankingConfig = RankingConfig()
) -> Counter:
    queries_df = spark.createDataFrame(
        queries, "item_id bigint, text string"
    ).selectExpr("*", "'x' AS term", "0 AS rank")
    return Counter(
        tuple(row.values())
        for row in collect_rows(
            rank_documents(documents(spark, rows), queries_df, config)
        )
    )


@pytest.mark.parametrize(
    "ranking",
    [
        RankingConfig(),
        RankingConfig(
            top=3,
            k1_tenths=12,
            b_percent=100,
            cells_per_term=0.1,
            terms_per_pass=40_000,
        ),
    ],
)
def test_ranks_and_scores_match_brute_force(spark, ranking):
    rng = random.Random(0)
    texts = [generate_words(rng, rng.randrange(1, 200)) for _ in range(250)]
    rows = [*texts, *[texts[0]] * 70, "Mixed-CASE_and 42nd É é", *make_edge_case_rows()]
    queries = [
        (item_id, " ".join(generate_words(rng, rng.randrange(1, 30))))
        for item_id in range(270)
    ]
    queries += [
        (-1, " ".join(texts[0])),
        (-2, "case É 42ND"),
        (-3, None),
        (-4, "?!"),
        (-5, "unheard"),
        (None, "no id"),
    ]
    queries += [
        (-6, "one"),
        (-6, "two texts"),
        queries[0],
        (-7, make_edge_case_rows()[3]["text"]),
    ]
    assert run_search(spark, rows, queries, ranking) == reference_ranking(
        rows, queries, ranking
    )


def test_ties_break_by_lowest_doc_id_and_zero_weight_term_matches_nothing(spark):
    rows = [
        {"doc_id": 1000 - i, "text": "everywhere " + "ab"[i % 2]} for i in range(1000)
    ]
    results = run_search(
        spark, rows, [(1, "a"), (2, "everywhere")], RankingConfig(top=4)
    )
    assert sorted(row[:3] for row in results) == [
        (1, 1, 2),
        (1, 2, 4),
        (1, 3, 6),
        (1, 4, 8),
    ]


@pytest.mark.parametrize(("cells_per_term", "most_rescored"), [(16, 0.1), (0.5, 1)])
def test_upper_bounds_hold_and_wide_sketches_prune_most_rescoring(
    cells_per_term, most_rescored
):
    rng = random.Random(1)
    corpus = TermCounts(
        pa.array([" ".join(generate_words(rng, 150)) for _ in range(2000)])
    )
    query_counts = TermCounts(
        pa.array([" ".join(generate_words(rng, 30)) for _ in range(40)])
    )
    weights = np.array(
        [
            int(1000 * log(2001 / (1 + np.sum(corpus.terms == term))))
            for term in query_counts.terms
        ]
    )
    queries = QueryBatch(
        list(range(40)),
        counts_to_offsets(np.bincount(query_counts.owners)),
        query_counts.terms,
        weights,
    )
    index = SketchIndex(
        corpus, 2000, 2000 * 150, RankingConfig(cells_per_term=cells_per_term)
    )

    exact_scores = index.scores(
        queries, *np.divmod(np.arange(40 * 2000), 2000)
    ).reshape(40, 2000)
    assert (index.upper_bounds(queries) >= exact_scores).all()
    collector = TopKCollector(queries, top=10)
    collector.search(index, np.arange(2000))
    assert collector.thresholds.tolist() == np.sort(exact_scores)[:, -10].tolist()
    assert collector.rescored <= most_rescored * exact_scores.size


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "word")]), (["word"], []), ([None, "..."], [(1, "word")])],
)
def test_returns_no_rows_without_documents_terms_or_queries(spark, rows, items):
    assert not run_search(spark, rows, items)


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="at least 1"):
        RankingConfig(top=0)
