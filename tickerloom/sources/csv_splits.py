"""Parse CSV files of any size: small files whole, and large files in the input splits of Spark's text reader.

A task that reads a split has neither the file's header nor the split's line offset. Both are derived from a small
per-split aggregate, which is joined back to the lines.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickerloom.functions.sql import with_columns, to_aliased_columns
from tickerloom.operators.csv_lines import (
    BAR_FILE_COLUMNS,
    CsvColumn,
    parse_lines,
    parse_numbered,
    with_places,
)
from tickerloom.sources.csv_folders import without_wildcards
from tickerloom.sources.outputs import OutputFolder

WHOLE_FILE_BYTES = 16 * 2**20

_BYTE_ORDER_MARK_BYTES = 3


def parse_files(
    found: DataFrame, columns: Sequence[CsvColumn] = BAR_FILE_COLUMNS, *carried: str
) -> DataFrame:
    """Parse CSV files from ``read_files`` like ``parse_lines``, reading those over ``WHOLE_FILE_BYTES`` in splits."""
    small_files = found.filter(f"length <= {WHOLE_FILE_BYTES}")
    large_files = found.filter(f"length > {WHOLE_FILE_BYTES}")
    parsed = parse_lines(small_files, columns, *carried)
    # Safe to collect: Spark has already listed these paths on the driver, along with those of all the smaller files.
    if paths := [path for (path,) in large_files.select("path").collect()]:
        lines = _read_numbered_lines(
            large_files.select("uri", "length", "file_name", "landed_at", *carried),
            paths,
            columns,
        )
        parsed = parsed.unionByName(parse_numbered(lines, columns, *carried))
    return parsed


def _read_numbered_lines(
    large_files: DataFrame, paths: list[str], columns: Sequence[CsvColumn]
) -> DataFrame:
    spark = large_files.sparkSession
    raw_lines = spark.read.text(without_wildcards(paths), lineSep="\n").selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS position",
        "value AS line",
    )
    # Materialize the lines, because a second scan could assign different splits and positions.
    lines = OutputFolder(spark).save("split_lines", raw_lines)
    aggregations = to_aliased_columns(
        first="min(position)",
        count="count(*)",
        bytes="sum(octet_length(line) + 1L)",
        opening=r"min(struct(position, line)) FILTER (WHERE line NOT IN ('', '\r'))",
    )
    split_stats = (
        lines.groupBy("uri", "split").agg(*aggregations).join(large_files, "uri")
    )
    file_window = "OVER (PARTITION BY uri)"
    split_offsets = with_columns(
        split_stats,
        shift="sum(count) OVER (PARTITION BY uri ORDER BY split) - count + 1 - first",
    )
    split_metadata = with_columns(
        split_offsets,
        heading=f"min(IF(opening IS NULL, NULL, struct(opening.position + shift AS no, opening.line))) {file_window}",
        # If the last line has no terminating line feed, a trailing carriage return is part of its content.
        unended_no=f"IF(length - sum(bytes) {file_window} IN (0, {_BYTE_ORDER_MARK_BYTES}), 0, sum(count) {file_window})",
    )
    split_headers = with_places(
        split_metadata, _strip_trailing_cr_sql("heading.line"), columns
    )
    # Without the hint, Spark would broadcast the highly compressed lines to the one task with their file's split stats.
    numbered_lines = with_columns(
        lines.join(split_headers.hint("shuffle_hash"), ["uri", "split"]),
        line_no="int(position + shift)",
    )
    stripped_lines = with_columns(
        numbered_lines,
        line=f"IF(line_no = unended_no, line, {_strip_trailing_cr_sql('line')})",
    )
    return stripped_lines.filter("line_no > heading.no AND line != ''")


def _strip_trailing_cr_sql(line: str) -> str:
    return rf"IF(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"
