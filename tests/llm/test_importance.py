"""Test that importance weights are the likelihood ratio of two n-gram models and that sampling follows them."""

import random
import re
from collections import Counter
from itertools import pairwise
from math import log

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_labels_df,
    make_edge_case_rows,
    generate_words,
    collect_rows,
    get_sample_data_dir,
)
from tickerloom.llm.importance import (
    gumbel_top_share,
    hash_ngrams,
    resample_by_importance,
)
from tickerloom.llm.tables import DOCUMENTS, LABELS


def test_log_weights_match_per_document_reference(spark):
    rng, num_buckets = random.Random(0), 2**6 + 1
    texts = [
        (" " if doc_id % 2 else " !! ").join(generate_words(rng, 30))
        for doc_id in range(40)
    ]
    labels = make_labels_df(
        spark, "quality", [(doc_id, doc_id % 2) for doc_id in range(20)]
    )
    actual = collect_by_id(
        resample_by_importance(documents(spark, texts), labels, bucket_bits=6)
    )

    ngram_counts = [
        Counter(hash_ngrams(pa.array([text]), 6)[1].tolist()) for text in texts
    ]
    raw_counts = sum(ngram_counts, Counter())
    target_counts = sum(ngram_counts[1:20:2], Counter())

    def compute_log_ratio(bucket: int) -> float:
        raw_prob = (raw_counts[bucket] + 1) / (raw_counts.total() + num_buckets)
        return log(
            (target_counts[bucket] + num_buckets * raw_prob)
            / (target_counts.total() + num_buckets)
            / raw_prob
        )

    for doc_id, counts in enumerate(ngram_counts):
        assert actual[doc_id]["n_grams"] == 2 * len(texts[doc_id].split()) - 1
        assert actual[doc_id]["log_weight"] == pytest.approx(
            sum(n * compute_log_ratio(bucket) for bucket, n in counts.items())
        )
    assert {doc_id for doc_id, row in actual.items() if row["kept"]} == set(
        range(1, 40, 2)
    )
    assert sorted(actual, key=lambda doc_id: -actual[doc_id]["key"]) == sorted(
        actual, key=lambda doc_id: actual[doc_id]["rank"]
    )


def test_reference_ngrams_map_one_to_one_to_hash_buckets():
    rng = random.Random(1)
    text = "".join(rng.choices(["a", "B", "é", "!", "?", " ", "\n"], k=3000))
    words = re.findall(r"[aBé]+|[!?]+", text)
    ngrams = [
        *words,
        *(
            "said twice" if first == second else (first, second)
            for first, second in pairwise(words)
        ),
    ]
    buckets = hash_ngrams(pa.array([text]), 60)[1].tolist()
    assert (
        len(set(zip(ngrams, buckets, strict=True)))
        == len(set(ngrams))
        == len(set(buckets))
    )


def test_sampling_frequency_is_proportional_to_weight(spark):
    weighted_docs = spark.range(100_000).selectExpr(
        "id AS doc_id", "ln(1 + 2 * (id % 2)) AS log_weight"
    )
    sample_size, high_weight_fraction = (
        gumbel_top_share(weighted_docs, 0.02, seed=3)
        .filter("kept")
        .selectExpr("count(*)", "avg(doc_id % 2)")
        .first()
    )
    assert (sample_size, high_weight_fraction) == (2000, pytest.approx(0.75, abs=0.03))


def test_keeps_high_quality_and_drops_low_quality_held_out_documents(spark):
    docs, labels = (
        table.read(spark, get_sample_data_dir()) for table in (DOCUMENTS, LABELS)
    )
    held_out = resample_by_importance(docs, labels.filter("doc_id % 3 != 0")).join(
        labels.filter("doc_id % 3 = 0"), "doc_id"
    )
    keep_rates = dict(
        held_out.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.9 and keep_rates[0] < 0.2


def test_samples_edge_case_rows_uniformly_without_target_and_handles_empty_input(spark):
    labels = make_labels_df(spark, "quality", [(None, 1), (-4, None), (-5, 0)])
    rows = collect_rows(
        resample_by_importance(
            documents(spark, make_edge_case_rows()), labels, keep_share=0.5
        )
    )
    assert sorted((row["rank"], row["kept"], row["log_weight"]) for row in rows) == [
        (n, n < 5, 0) for n in range(10)
    ]
    assert resample_by_importance(documents(spark, []), labels.limit(0)).isEmpty()
