"""Read landing logs as streaming sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tickerloom.functions.sql import with_columns, literal
from tickerloom.sources import files
from tickerloom.sources.markers import read_marker, write_marker
from tickerloom.sources.parquet import create_overwrite_writer
from tickerloom.sources.tables import InputTable

DEFAULT_BATCHES = 3
MAX_BATCH_BYTES = 64 * 2**30


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Create a reader that ingests all new files in micro-batches of up to ``batch_bytes``, or one file if larger.

    The limit is capped at ``MAX_BATCH_BYTES``. ``maxFileAge`` is raised because, by default, Spark skips files more
    than a week older than the newest.
    """
    max_bytes = min(batch_bytes or MAX_BATCH_BYTES, MAX_BATCH_BYTES)
    return spark.readStream.option("maxFileAge", "36500d").option(
        "maxBytesPerTrigger", max_bytes
    )


def assign_arrival_waves(
    rows: DataFrame, timestamp_column: str, num_waves: int
) -> DataFrame:
    """Add a zero-based ``wave`` column that bins rows by arrival time into ``num_waves`` approximate quantiles."""
    if num_waves < 1:
        raise ValueError(f"there must be at least one batch, got {num_waves}")
    epoch_seconds = (
        f"timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', {timestamp_column})"
    )
    percentiles = ", ".join(
        literal(wave / num_waves) for wave in range(1, num_waves + 1)
    )
    (upper_bounds,) = rows.selectExpr(
        f"percentile_approx({epoch_seconds}, array({percentiles}), 100)"
    ).first()
    return with_columns(
        rows,
        wave=" + ".join(
            [
                "0",
                *(
                    f"int({epoch_seconds} > {bound})"
                    for bound in (upper_bounds or [])[:-1]
                ),
            ]
        ),
    )


def stream_log(
    spark: SparkSession, data_dir: str, log: InputTable, inbox: str, batches: int
) -> DataFrame:
    """Stream a landing log with its declared schema, splitting existing data into at least ``batches`` micro-batches.

    A folder is watched in place, so later runs pick up newly added files. A single file cannot span micro-batches,
    so it is first copied to ``inbox``, partitioned by delivery time.
    """
    source_path = stream_path = data_path = log.locate(spark, data_dir)
    if not files.is_folder(spark, source_path):
        stream_path = f"{inbox}/{log.name}"
        data_path = f"{inbox}/{log.name}/{files.get_file_version(spark, source_path)}"
        if not read_marker(spark, f"{data_path}/_copied.json"):
            source_df = spark.read.schema(log.schema).parquet(source_path)
            create_overwrite_writer(
                assign_arrival_waves(source_df, log.delivered_at, batches)
            ).partitionBy("wave").parquet(data_path)
            write_marker(spark, f"{data_path}/_copied.json", {"source": source_path})
    reader = create_file_stream_reader(
        spark, 1 + files.size_in_bytes(spark, data_path) // batches
    ).schema(log.schema)
    return (
        reader.option("recursiveFileLookup", stream_path != source_path)
        .parquet(stream_path)
        .select(*log.types)
    )
