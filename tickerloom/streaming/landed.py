"""Streaming ingestion from a folder of per-ticker CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions.sql import to_aliased_columns
from tickerloom.operators.csv_lines import parse_lines
from tickerloom.plans.landed import (
    STACKED_COLUMNS,
    filter_accepted_lines,
    with_parse_outcome,
    save_lines,
)
from tickerloom.session import create_small_files_session
from tickerloom.sources import files
from tickerloom.sources.csv_folders import lay_out_files, read_paths, watch_files
from tickerloom.sources.csv_splits import parse_files
from tickerloom.sources.feeds import (
    DEFAULT_BATCHES,
    create_file_stream_reader,
    assign_arrival_waves,
)
from tickerloom.sources.outputs import OutputFolder
from tickerloom.sources.tables import LANDED_FILES
from tickerloom.streaming.runs import run_until_caught_up

_TABLE = "stacked_lines"


def append_new_files(spark: SparkSession, folder: str, output: OutputFolder) -> None:
    """Parse the folder's new CSV files, regardless of size, and append their lines to ``stacked_lines``.

    The stream's checkpoint assigns files to micro-batches. They are then parsed with the batch reader, which splits
    large files. A retried batch overwrites its own partition, so no file is lost or appended twice.
    """
    files.require_exists(spark, folder, "the watched folder")
    table_path = output.path(_TABLE)
    if files.exists(spark, f"{table_path}/_spark_metadata"):
        raise ValueError(
            f"{table_path} belongs to a file sink, whose log would hide new batches; use another output_dir"
        )
    files.make_folder(spark, table_path)
    session = create_small_files_session(spark)

    def append_batch(new_files: DataFrame, batch_id: int) -> None:
        # Safe to collect: the stream already holds this batch's paths on the driver.
        paths = [path for (path,) in new_files.collect()]
        save_lines(
            parse_files(read_paths(session, paths)), f"{table_path}/batch={batch_id}"
        )

    run_until_caught_up(
        watch_files(
            create_file_stream_reader(session), folder
        ).writeStream.foreachBatch(append_batch),
        output,
    )


def read_stacked_bars(output: OutputFolder) -> DataFrame:
    """Read all valid bars ingested so far by ``append_new_files``."""
    schema = with_parse_outcome(
        parse_lines(output.spark.createDataFrame([], LANDED_FILES.schema))
    ).schema
    return filter_accepted_lines(
        output.spark.read.schema(schema).parquet(output.path(_TABLE))
    ).select(*STACKED_COLUMNS)


def stream_landed_files(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Append each new CSV file's bars to the combined history exactly once, and aggregate that history by date.

    Without ``folder``, the files archived in the ``landed_files`` table are replayed in their original arrival order.
    Malformed lines are written to ``stacked_lines/batch=N/outcome=rejected`` with their file name and reason.
    """
    output = OutputFolder(spark, OutputFolder(spark, output_dir).path("landed_files"))
    if folder is None:
        archived_files = assign_arrival_waves(
            LANDED_FILES.read(spark, data_dir), LANDED_FILES.delivered_at, batches
        )
        for wave in range(batches):
            lay_out_files(archived_files.filter(f"wave = {wave}"), output.path("inbox"))
            append_new_files(spark, output.path("inbox"), output)
    else:
        append_new_files(spark, folder, output)
    aggregations = to_aliased_columns(
        bars="count(*)", tickers="count(DISTINCT ticker)", priced_bars="count(close)"
    )
    return read_stacked_bars(output).groupBy("date").agg(*aggregations)
