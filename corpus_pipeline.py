"""Build training shards from raw documents: drop toxic, duplicate and contaminated ones, mix sources, and shard.

Each stage takes the Spark session, the previous stage's output, and the data directory containing ``documents``,
``labels`` and ``benchmark``. Its output is written to Parquet and read back, so a downstream failure does not
recompute it.

Every stage except the last returns exactly the columns of ``documents``. All stages drop rows with a null ``doc_id``
and return an empty table for empty input. Null text is treated as empty and is never flagged as toxic, duplicate or
contaminated. Texts are never truncated, and nulls in other columns pass through.
"""

import argparse
import json

from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions.sql import to_aliased_columns
from tickerloom.llm.decontamination import find_leaks
from tickerloom.llm.jaccard import jaccard_join
from tickerloom.llm.jobs import NUM_SHARDS, train_toxicity_model
from tickerloom.llm.mixing import Weights, filter_to_mixture, mix_sources
from tickerloom.llm.sharding import assign_shards
from tickerloom.llm.spread import materialize_for_join, without
from tickerloom.llm.tables import BENCHMARK, DOCUMENTS
from tickerloom.llm.toxicity import grade_toxicity
from tickerloom.session import get_cluster_session, limit_arrow_batches
from tickerloom.sources.outputs import OutputFolder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a severity model on the labels in ``sf_dir`` and drop all rows of each ``doc_id`` it flags as toxic."""
    return without(
        _prepare_documents(docs),
        grade_toxicity(docs, train_toxicity_model(spark, sf_dir)).filter("toxic"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate group. If that id repeats, keep the row that sorts first."""
    docs = _prepare_documents(docs)
    flag_columns = to_aliased_columns(
        first="every(doc_id = component_id)", repeated="count(*) > 1"
    )
    id_flags = jaccard_join(docs).groupBy("doc_id").agg(*flag_columns)
    unique_docs = without(docs, id_flags.filter("repeated OR NOT first"))
    duplicate_ids = materialize_for_join(
        id_flags.filter("repeated AND first").select("doc_id"), "repeated"
    )
    if duplicate_ids.isEmpty():
        return unique_docs
    deduplicated = (
        docs.join(duplicate_ids, "doc_id")
        .groupBy("doc_id")
        .agg(*to_aliased_columns(row=f"min(struct({', '.join(docs.columns)}))"))
    )
    return unique_docs.unionByName(deduplicated.select("row.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage, along with any rows that share their ``doc_id``."""
    return without(
        _prepare_documents(docs),
        find_leaks(docs, BENCHMARK.read(spark, sf_dir)).filter("contaminated"),
    )


def mix(
    spark: SparkSession, docs: DataFrame, sf_dir: str, weights: Weights | None = None
) -> DataFrame:
    """Downsample to the target source mixture. Without ``weights``, each source is capped at 15% of the input."""
    return filter_to_mixture(_prepare_documents(docs), weights)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot``, which define the training read order. Rows sharing an id get its earliest position.

    Shard boundaries follow a schedule that interleaves the sources at their input proportions, so every shard
    preserves the mixture. Assignments are computed on ids and sizes, then joined back to the texts once.
    """
    docs = _prepare_documents(docs)
    schedule = (
        mix_sources(docs, max_share=1)
        .groupBy("doc_id")
        .agg(*to_aliased_columns(order="min(slot)"))
    )
    assignments = assign_shards(docs, NUM_SHARDS, order=schedule)
    positions = (
        assignments.groupBy("doc_id")
        .agg(*to_aliased_columns(place="min(struct(shard, slot))"))
        .select("doc_id", "place.*")
    )
    return docs.join(materialize_for_join(positions, "places"), "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run_pipeline(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    weights: Weights | None = None,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, mixing sources by their relative ``weights``.

    Each stage's output is written to ``output_dir`` under the stage name.
    """
    output = OutputFolder(spark, output_dir)
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        options = {"weights": weights} if stage is mix else {}
        docs = output.save(name, stage(spark, docs, sf_dir, **options))
    return docs


def _prepare_documents(docs: DataFrame) -> DataFrame:
    """Limit the Arrow batch size, select the document columns and drop null ids.

    Every stage calls this because each can run standalone in any session.
    """
    limit_arrow_batches(docs.sparkSession)
    return docs.select(*DOCUMENTS.types).filter("doc_id IS NOT NULL")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument("output_dir", help="the folder that gets one table per stage")
    parser.add_argument(
        "--weights",
        type=json.loads,
        help='relative weights by source, as in {"web": 3, "code": 1}',
    )
    arguments = parser.parse_args()
    run_pipeline(
        get_cluster_session("corpus pipeline"),
        arguments.data_dir,
        arguments.output_dir,
        arguments.weights,
    )
