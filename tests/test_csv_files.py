"""Test exporting named CSV files, reimporting them, and reading large files in splits."""

import math
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest

from tests import markets
from tests.compare import assert_same_rows, query_duckdb
from tickerloom.plans import landed, prices
from tickerloom.session import derive_session
from tickerloom.sources import csv_splits
from tickerloom.sources.outputs import OutputFolder
from tickerloom.streaming import landed as file_streams


def contents(folder: Path) -> dict[str, str]:
    return {
        str(file.relative_to(folder)): file.read_text()
        for file in folder.rglob("*")
        if file.is_file()
    }


def get_file_mtimes(folder: Path) -> set[tuple[Path, int]]:
    return {
        (file.relative_to(folder), file.stat().st_mtime_ns)
        for file in folder.rglob("*.csv")
    }


def test_csv_export_import_round_trip(spark, odd_market, tmp_path):
    prices.export_ticker_files(spark, odd_market, output_dir=str(tmp_path))
    imported_df = landed.import_csv_feed(
        spark, "unused", folder=str(tmp_path / "ticker_files"), output_dir=str(tmp_path)
    )
    expected = query_duckdb("ingest_price_bars", odd_market).drop_columns("is_filled")
    assert_same_rows(imported_df.select(expected.column_names), expected)


@pytest.fixture
def downloads(tmp_path) -> str:
    """Write synthetic, deliberately malformed CSV files covering BOMs, leading blank lines and line endings."""
    folder = tmp_path / "downloads"
    body = "".join(
        f"2023-01-{1 + n % 35},{n}\r\n" + "\n" * (n % 3) for n in range(2000)
    )
    files = {
        name: text
        for name, text in markets.EDGE_CASE_FILES.items()
        if name[:1].isalpha() and ":" not in name
    }
    files |= {
        "long [1]*.csv": f"\ufeff{'\r\n' * 3000}Date,Close\r\n{body}",
        "small.csv": "Date\n2023-01-02",
    }
    for bom in ("", "\ufeff"):
        for index, ending in enumerate(("", "\r", "\r\n", "\r\r\n", "\n\r")):
            files[f"end {len(bom)} {index}.csv"] = (
                f"{bom}Date,Name\n2023-01-02,one\r\n2023-01-03,two{ending}"
            )
    folder.mkdir()
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_split_import_is_idempotent_and_matches_whole_file_ids(
    spark, downloads, tmp_path, monkeypatch
):
    expected = landed.import_csv_feed(spark, "unused", folder=downloads)
    monkeypatch.setattr(csv_splits, "WHOLE_FILE_BYTES", 1000)
    # With this limit, Spark fails on any whole-file read of a larger file.
    session = derive_session(spark, {"spark.sql.sources.binaryFile.maxLength": "1000"})
    for _ in range(2):
        assert_same_rows(
            landed.import_csv_feed(
                session, "unused", folder=downloads, output_dir=str(tmp_path)
            ),
            expected,
        )


def test_append_new_files_rejects_output_with_file_sink_metadata(
    spark, downloads, tmp_path
):
    # A file sink's metadata log would hide the appended rows from readers.
    (tmp_path / "stacked_lines" / "_spark_metadata").mkdir(parents=True)
    with pytest.raises(ValueError, match="another output_dir"):
        file_streams.append_new_files(spark, downloads, OutputFolder(spark, tmp_path))
