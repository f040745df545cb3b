"""Jobs that ingest and audit per-ticker CSV exports."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tickerloom.concurrency import run_concurrently
from tickerloom.functions.sql import with_columns, literal, to_aliased_columns
from tickerloom.operators.csv_feeds import (
    CSV_FEEDS,
    IDS_PER_FILE,
    lines_to_log_records,
    assign_file_numbers,
)
from tickerloom.operators.csv_lines import (
    BAR_FILE_COLUMNS,
    IS_CSV,
    audit_files,
    parse_lines,
)
from tickerloom.sources import files
from tickerloom.sources.csv_folders import lay_out_files, read_files
from tickerloom.sources.csv_splits import parse_files
from tickerloom.sources.outputs import OutputFolder, new_scratch_path
from tickerloom.sources.parquet import append_to_log, create_overwrite_writer
from tickerloom.sources.tables import LANDED_FEEDS, LANDED_FILES

# Top-level folder under which the ``landed_feeds`` table archives each feed's downloads.
ARCHIVED_FEEDS = {
    "investor_flows": "flows",
    "index_bars": "indexes",
    "signal_bars": "signals",
}

_FILE_KEYS = ["path", "landed_at"]
_MANIFEST_SCHEMA = (
    "path string, landed_at timestamp_ntz, file_no bigint, imported boolean"
)

STACKED_COLUMNS = ("ticker", *(column.name for column in BAR_FILE_COLUMNS))


def with_parse_outcome(lines: DataFrame) -> DataFrame:
    """Mark parsed lines as 'accepted' or 'rejected', keeping the raw text only for rejected lines.

    Partitioning a write by ``outcome`` then yields both the valid and the quarantined rows in one pass over the files.
    """
    return with_columns(
        lines,
        outcome="IF(reason IS NULL, 'accepted', 'rejected')",
        line="IF(reason IS NULL, NULL, line)",
    )


def save_lines(lines: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the parsed lines, partitioned by ``outcome``, and read them back."""
    with_outcome = with_parse_outcome(lines)
    create_overwrite_writer(with_outcome).partitionBy("outcome").parquet(path)
    return lines.sparkSession.read.schema(with_outcome.schema).parquet(path)


def filter_accepted_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that ``with_parse_outcome`` marked as accepted."""
    return lines.filter("outcome = 'accepted'")


def stack_landed_files(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Combine a folder of ``<ticker>.csv`` files into one typed table, matching columns by header name.

    If ``folder`` is omitted, the files archived in ``landed_files`` are extracted to a scratch folder. Bars are written
    to ``stacked_lines/outcome=accepted``, and malformed lines, with file name and reason, to ``outcome=rejected``.
    """
    if folder is None:
        folder = new_scratch_path(spark)
        lay_out_files(LANDED_FILES.read(spark, data_dir), folder)
    path = OutputFolder(spark, output_dir).path("stacked_lines")
    return filter_accepted_lines(
        save_lines(parse_files(read_files(spark, folder)), path)
    ).select(*STACKED_COLUMNS)


def import_csv_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: str = "price_bars",
    folder: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally load a folder of CSV downloads, one per series, into the input table that the other jobs read.

    ``feed`` is price_bars, investor_flows, index_bars or signal_bars. Rows are appended to ``<feed>.parquet``, so
    ``output_dir`` can serve as a data folder, and the full table is returned. Malformed lines are appended to
    ``rejected_<feed>_lines``. If ``folder`` is omitted, the files come from ``landed_files`` or ``landed_feeds``.

    The ``<feed>_files`` manifest records each file's path and landing time, and already imported files are skipped.
    File numbers and line ids are assigned before the append, so retrying an interrupted import can at worst write
    exact duplicates (at-least-once delivery), which every job tolerates.
    """
    if feed not in CSV_FEEDS:
        raise ValueError(f"choose a feed from {list(CSV_FEEDS)}, got {feed!r}")
    output = OutputFolder(spark, output_dir)
    feed_spec = CSV_FEEDS[feed]
    log_path = output.path(f"{feed}.parquet")
    downloads = (
        read_files(spark, folder)
        if folder
        else read_archived_downloads(spark, data_dir, feed)
    ).filter(IS_CSV)
    manifest_path = output.path(f"{feed}_files")
    pending_files = _register_files(
        manifest_path,
        downloads.select(*_FILE_KEYS),
        _first_free_file_no(spark, log_path, feed_spec.recency[1]),
    )

    parsed = (parse_files if folder else parse_lines)(
        downloads.join(pending_files, _FILE_KEYS), feed_spec.columns, "file_no"
    )
    lines = save_lines(parsed, output.path(f"{feed}_last_import"))
    deliveries = lines_to_log_records(filter_accepted_lines(lines), feed_spec)
    rejected = lines.filter("outcome = 'rejected'").select(
        "file_no", "file_name", "line_no", "line", "reason"
    )
    run_concurrently(
        spark,
        lambda: append_to_log(deliveries, log_path, feed_spec.series),
        lambda: rejected.write.parquet(
            output.path(f"rejected_{feed}_lines"), mode="append"
        ),
    )
    with_columns(pending_files, imported="true").write.parquet(
        manifest_path, mode="append"
    )
    return spark.read.schema(deliveries.schema).parquet(log_path)


def import_landed_feeds(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Import the archived flow, index and signal downloads, and return file and delivery counts per series."""
    output = OutputFolder(spark, output_dir)

    def import_and_summarize(feed: str) -> DataFrame:
        (timestamp_column, id_column), series_column = (
            CSV_FEEDS[feed].recency,
            CSV_FEEDS[feed].series,
        )
        aggregations = to_aliased_columns(
            files=f"count(DISTINCT {id_column} DIV {IDS_PER_FILE})",
            deliveries="count(*)",
            last_landed_at=f"max({timestamp_column})",
        )
        log = import_csv_feed(spark, data_dir, feed=feed, output_dir=output.root)
        return log.groupBy(
            *to_aliased_columns(feed=literal(feed), series=series_column)
        ).agg(*aggregations)

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(import_and_summarize, feed) for feed in ARCHIVED_FEEDS)
        ),
    )


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archived file is read, its accepted and rejected line counts, and its missing columns."""
    return audit_files(LANDED_FILES.read(spark, data_dir))


def read_archived_downloads(
    spark: SparkSession, archive_dir: str, feed: str
) -> DataFrame:
    """Read a feed's files from a data folder's archive, each with its original ``path`` and base ``file_name``."""
    if feed not in ARCHIVED_FEEDS:
        return with_columns(LANDED_FILES.read(spark, archive_dir), path="file_name")
    feed_files = LANDED_FEEDS.read(spark, archive_dir).filter(
        f"startswith(file_name, '{ARCHIVED_FEEDS[feed]}/')"
    )
    return with_columns(
        feed_files, path="file_name", file_name="substring_index(file_name, '/', -1)"
    )


def _first_free_file_no(spark: SparkSession, log_path: str, id_column: str) -> int:
    """Return the first file number whose id range is above every id in the log, including ids from other writers."""
    if not files.exists(spark, log_path):
        return 0
    (max_id,) = (
        spark.read.schema(f"{id_column} bigint")
        .parquet(log_path)
        .selectExpr(f"max({id_column})")
        .first()
    )
    return max(0, max_id or 0) // IDS_PER_FILE + 1


def _register_files(
    manifest_path: str, source_files: DataFrame, next_file_no: int
) -> DataFrame:
    """Number new files and add them to the manifest, then return all of ``source_files`` still pending import."""
    spark = source_files.sparkSession

    def read_manifest() -> DataFrame:
        entries = spark.read.schema(_MANIFEST_SCHEMA).parquet(manifest_path)
        return entries.groupBy(*_FILE_KEYS).agg(
            *to_aliased_columns(file_no="min(file_no)", imported="any(imported)")
        )

    new_files = source_files
    if files.exists(spark, manifest_path):
        new_files = source_files.join(read_manifest(), _FILE_KEYS, "left_anti")
        (next_file_no,) = (
            read_manifest()
            .selectExpr(f"greatest(max(file_no) + 1, {next_file_no}L)")
            .first()
        )
    with_columns(
        assign_file_numbers(new_files, next_file_no), imported="false"
    ).write.parquet(manifest_path, mode="append")
    return (
        read_manifest()
        .filter("NOT imported")
        .join(source_files, _FILE_KEYS, "left_semi")
    )
