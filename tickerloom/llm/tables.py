"""Corpus table definitions and helpers for materializing intermediate tables in the shared folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.sampling import sample_at_most
from tickerloom.operators.skew import repartition_for_parallelism
from tickerloom.sources.outputs import OutputFolder
from tickerloom.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)

LABELS = InputTable("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})

BENCHMARK = InputTable("benchmark", {"item_id": "bigint", "text": "string"})


def sanitize_text_sql(text_expr: str) -> str:
    """Return SQL that converts ``text_expr`` to valid UTF-8 and replaces null with an empty string."""
    return f"coalesce(make_valid_utf8(string({text_expr})), '')"


def select_sanitized_text(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id``, ``text`` cleaned by ``sanitize_text_sql``, and any extra SQL expressions."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", f"{sanitize_text_sql('text')} AS text", *extra_exprs
    )


def materialize_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back, so it is computed only once.

    Intermediate tables are much smaller than the text data that the session's shuffles are sized for, so they are
    repartitioned first to avoid writing many small files.
    """
    return OutputFolder(df.sparkSession).save(
        name, repartition_for_parallelism(df, growth=1 / 8)
    )


def sample_labels(labels: DataFrame, limit: int, seed: int) -> DataFrame:
    """Sample at most ``limit`` rows by a hash of ``doc_id``. The limit makes the result safe to broadcast."""
    return F.broadcast(
        sample_at_most(labels.filter("doc_id IS NOT NULL"), limit, seed, "doc_id")
    )
