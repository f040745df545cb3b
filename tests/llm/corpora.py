"""Helpers for building small test corpora. All generated texts are synthetic."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names the operators use for their own intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "_range",
        "_salt",
        "base_failed",
        "block",
        "component_id",
        "contaminated",
        "draw",
        "grade",
        "kept",
        "key",
    ),
    *(
        "lane",
        "leader",
        "matches",
        "n_words",
        "place",
        "quality",
        "rank",
        "shard",
        "size",
        "slot",
        "spans",
        "start",
    ),
    *("stratum", "toxic", "words"),
)

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéü"
]
_STOP_WORDS = ["the", "of", "and", "a", "to", "in"]


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate a random mix of frequent stop words and rare nonsense words."""
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        )
        for _ in range(num_words)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced."""
    edited = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited[index] = f"edit{rng.randrange(10**6)}"
    return edited


def make_documents_table(rows: Iterable[dict | str | list[str] | None]) -> pa.Table:
    """Build an Arrow table of documents from texts, word lists or partial rows. Ids default to the 0-based row index."""

    def fill_defaults(index: int, row: dict | str | list[str] | None) -> dict:
        row = row if isinstance(row, dict) else {"text": row}
        text = (
            " ".join(row["text"])
            if isinstance(row.get("text"), list)
            else row.get("text")
        )
        return (
            {"doc_id": index, "lang": "en", "source": "web", "n_chars": len(text or "")}
            | row
            | {"text": text}
        )

    return pa.Table.from_pylist(
        [fill_defaults(*row) for row in enumerate(rows)], DOCUMENT_SCHEMA
    )


def documents(
    spark: SparkSession, rows: Iterable[dict | str | list[str] | None]
) -> DataFrame:
    """Build a multi-partition DataFrame from ``make_documents_table``, adding ``CONFLICTING_COLUMN_NAMES`` as columns."""
    return (
        spark.createDataFrame(make_documents_table(rows))
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("x")))
    )


def make_labels_df(
    spark: SparkSession, column: str, values: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    """Build a DataFrame with ``doc_id`` and one label column."""
    rows = [{"doc_id": doc_id, column: value} for doc_id, value in values]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            rows, pa.schema({"doc_id": pa.int64(), column: pa.int32()})
        )
    )


def make_edge_case_rows() -> list[dict]:
    """Return rows with nulls in every column, empty and very long texts, and duplicate rows and ids.

    All non-null ids are negative.
    """
    rng = random.Random(1)
    duplicate_row = {"doc_id": -5, "text": " ".join(generate_words(rng, 60))}
    return [
        {"doc_id": -1, "text": None, "lang": None, "source": None, "n_chars": None},
        {"doc_id": -2, "text": ""},
        {"doc_id": -3, "text": " \t\r\n\x0b\x0c "},
        {"doc_id": -4, "text": " ".join(generate_words(rng, 250_000))},
        duplicate_row,
        duplicate_row,
        {"doc_id": -6, "text": "one id"},
        {"doc_id": -6, "text": "but two texts"},
        {"doc_id": None, "text": "no id at all"},
        {"doc_id": -(2**63), "text": "\0 \U0001f600 İ ſ K     é"},
    ]


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a small DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def collect_by_id(df: DataFrame) -> dict[int | None, dict]:
    """Collect a DataFrame into a dict keyed by ``doc_id``, keeping one row per id."""
    return {row["doc_id"]: row for row in collect_rows(df)}


def get_sample_data_dir(name: str = "sf0.01") -> str:
    """Return the directory of realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
