"""End-to-end tests that each pipeline stage is applied and clean documents pass through."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_words,
    collect_rows,
    make_documents_table,
)
from tests.llm.test_mixing import reference_schedule
from tests.plans import get_shuffle_keys
from tickerloom.llm import spread

CLEAN = range(400)
TOXIC = range(400, 440)
COPIES = range(440, 470)
LEAKS = range(470, 480)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write clean documents (half from one source) plus toxic, duplicate and contaminated ones. The insult is synthetic."""
    rng = random.Random(0)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark_items = [generate_words(rng, 25) for _ in LEAKS]
    texts = [generate_words(rng, 120) for _ in CLEAN]
    texts += [generate_words(rng, 50) + ["blockhead"] for _ in TOXIC]
    texts += [
        replace_random_words(rng, texts[doc_id % 10], doc_id % 2) for doc_id in COPIES
    ]
    texts += [
        generate_words(rng, 70) + item + generate_words(rng, 30)
        for item in benchmark_items
    ]
    rows = [
        {"text": text, "source": "hot" if i % 2 else f"source {i % 8}"}
        for i, text in enumerate(texts)
    ]
    flags = pa.array([int(doc_id in TOXIC) for doc_id in range(0, 440, 2)], pa.int32())
    tables = {
        "documents": make_documents_table(rows),
        "labels": pa.table(
            {"doc_id": range(0, 440, 2), "quality": flags, "toxic": flags}
        ),
        "benchmark": pa.table(
            {
                "item_id": range(len(benchmark_items)),
                "text": list(map(" ".join, benchmark_items)),
            }
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_drops_expected_documents_and_shards_preserve_the_mix(
    spark, data_dir, tmp_path, monkeypatch
):
    sharded_rows = collect_rows(
        corpus_pipeline.run_pipeline(spark, data_dir, str(tmp_path))
    )
    stage_outputs = [
        pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(output.column_names == DOCUMENT_SCHEMA.names for output in stage_outputs)
    ids_by_stage = [sorted(output["doc_id"].to_pylist()) for output in stage_outputs]
    assert ids_by_stage[:3] == [[*CLEAN, *COPIES, *LEAKS], [*CLEAN, *LEAKS], [*CLEAN]]
    assert sorted(
        Counter(stage_outputs[3]["source"].to_pylist()).values()
    ) == pytest.approx([50, 50, 50, 50, 60], abs=1)

    sharded_rows.sort(key=lambda row: (row["shard"], row["slot"]))
    sizes = Counter(stage_outputs[3]["source"].to_pylist())
    assert sorted(row["doc_id"] for row in sharded_rows) == ids_by_stage[3]
    assert [row["source"] for row in sharded_rows] == reference_schedule(sizes, sizes)
    assert len({(row["shard"], row["source"]) for row in sharded_rows}) == 16 * 5

    monkeypatch.setattr(spread, "MAX_BROADCAST_ROWS", 0)
    reordered_df = spark.createDataFrame(stage_outputs[3].sort_by("text"))
    resharded_df = corpus_pipeline.shard(spark, reordered_df, data_dir)
    assert collect_rows(resharded_df.orderBy("shard", "slot")) == sharded_rows
    assert get_shuffle_keys(resharded_df) == ["doc_id", "doc_id"]


def test_pipeline_applies_explicit_mixing_weights(spark, data_dir, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("mixing", corpus_pipeline.mix)])
    mixed_rows = collect_rows(
        corpus_pipeline.run_pipeline(spark, data_dir, weights={"hot": 8, "source 0": 1})
    )
    assert Counter(row["source"] for row in mixed_rows) == {"hot": 240, "source 0": 30}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, data_dir, name, stage
):
    rows = [row | {"source": None} for row in make_edge_case_rows()]
    result_df = stage(spark, documents(spark, rows), data_dir)
    ids = [row["doc_id"] for row in rows if row["doc_id"] is not None]
    assert result_df.columns == DOCUMENT_SCHEMA.names + ["shard", "slot"] * (
        name == "sharding"
    )
    assert sorted(row["doc_id"] for row in collect_rows(result_df)) == sorted(
        set(ids) if name == "near_duplicates" else ids
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, data_dir, name, stage):
    assert stage(spark, documents(spark, []), data_dir).isEmpty()
