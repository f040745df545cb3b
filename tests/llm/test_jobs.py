"""Test job outputs on realistic documents against a SQL reference where possible, and plain Python otherwise."""

import hashlib
import re
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.compare import assert_same_rows, query_duckdb
from tests.llm.corpora import collect_by_id, collect_rows, get_sample_data_dir
from tests.llm.test_alignment import reference_alignments
from tests.llm.test_credentials import reference_secret_spans
from tickerloom.llm import jobs
from tickerloom.llm.token_files import tokenizer_file


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    rows = (
        pq.read_table(f"{get_sample_data_dir()}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.scan_licenses, "exact_license_notices"),
        (jobs.group_near_duplicates, "near_duplicate_groups"),
        (jobs.judge_by_rules, "text_measures"),
        (jobs.search_documents, "best_matches"),
        (jobs.cut_repeated_passages, "unrepeated_words"),
    ],
)
def test_sql_expressible_columns_match_duckdb(spark, job, table):
    expected = query_duckdb(table, get_sample_data_dir())
    assert_same_rows(
        job(spark, get_sample_data_dir()).select(expected.column_names), expected
    )


def test_token_checksums_match_tokenizer_output(spark, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(jobs.TOKENIZER))
    token_ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for text in texts.values()
    ]
    checksums = (zlib.crc32(np.array(tokens, "<u4")) for tokens in token_ids)
    expected = list(
        zip(
            texts,
            accumulate(map(len, token_ids), initial=0),
            map(len, token_ids),
            checksums,
        )
    )
    assert [
        tuple(row.values())
        for row in collect_rows(
            jobs.pack_tokens(spark, get_sample_data_dir()).orderBy("doc_id")
        )
    ] == expected


def test_secret_digests_match_reference_regexes(spark, texts):
    actual = collect_by_id(jobs.scan_secrets(spark, get_sample_data_dir()))
    for doc_id, text in texts.items():
        spans = [":".join(map(str, span)) for span in reference_secret_spans(text)]
        assert (
            actual[doc_id]["base_sha256"]
            == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert actual[doc_id]["n_hex"] == sum(span.startswith("hex") for span in spans)
        assert set(spans) <= set(actual[doc_id]["spans"].split(","))
    assert any(row["n_assign"] for row in actual.values())


def test_flags_exactly_the_documents_containing_benchmark_items(spark, texts):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    benchmark_items = list(
        map(
            normalize_text,
            pq.read_table(f"{get_sample_data_dir()}/benchmark.parquet")[
                "text"
            ].to_pylist(),
        )
    )
    contaminated_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(map(normalize_text(text).__contains__, benchmark_items))
    }
    assert (
        contaminated_ids
        and set(
            collect_by_id(
                jobs.flag_benchmark_leaks(spark, get_sample_data_dir()).filter(
                    "contaminated"
                )
            )
        )
        == contaminated_ids
    )


def test_produces_sixteen_balanced_shards(spark):
    shards = collect_rows(
        jobs.shard_documents(spark, get_sample_data_dir())
        .groupBy("shard", "law", "grown_shard")
        .sum("size")
    )
    assert sorted(tuple(row.values())[:3] for row in shards) == [
        (shard, "bytes", None) for shard in range(16)
    ]
    assert max(row["sum(size)"] for row in shards) < 1.3 * min(
        row["sum(size)"] for row in shards
    )


def test_alignment_digests_match_whole_text_reference(spark, texts):
    expected = {}
    for doc_id, (*counts, groups) in zip(
        texts, reference_alignments(list(texts.values()))
    ):
        expected[doc_id] = (
            doc_id,
            *counts,
            groups and hashlib.sha256(groups.encode()).hexdigest(),
        )
    actual = collect_by_id(jobs.align_tokens(spark, get_sample_data_dir()))
    assert {doc_id: tuple(row.values()) for doc_id, row in actual.items()} == expected
