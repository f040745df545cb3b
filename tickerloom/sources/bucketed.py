"""Daily time series stored as Spark bucketed tables.

Spark reads the bucket spec from the catalog, so a filter on one series is pruned to a single bucket. Windows
partitioned by series and joins between tables with the same bucket count need no shuffle.

The tables are external: their files stay in the output folder, alongside a marker file with the metadata needed to
register them in another session's catalog.
"""

import hashlib
import json
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions.sql import literal
from tickerloom.session import derive_session
from tickerloom.sources import files
from tickerloom.sources.markers import read_marker, write_marker
from tickerloom.sources.parquet import create_overwrite_writer

BUCKET_BYTES = 256 * 2**20
MAX_BUCKETS = 16_384

_BUCKETED_JOIN_CONF = {
    # To avoid skew, Spark reshuffles by default unless bucketed on all join keys. Series are too small to cause skew.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Skip re-sorting buckets that consist of a single file.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


def bucket_count(spark: SparkSession, input_bytes: int) -> int:
    """Return a bucket count that scales with input size, with at least one bucket per core.

    Bucketing uses the same hash as shuffles, and the count is a divisor or multiple of the shuffle partition count.
    Output from a window partitioned by series therefore needs no extra shuffle and yields one file per bucket or task.
    """
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    min_buckets = min(
        max(input_bytes // BUCKET_BYTES, spark.sparkContext.defaultParallelism),
        MAX_BUCKETS,
    )
    return next(
        n
        for n in count(min_buckets)
        if max(n, num_partitions) % min(n, num_partitions) == 0
    )


def save_bucketed(
    df: DataFrame, path: str, series_key: str, num_buckets: int
) -> DataFrame:
    """Overwrite the table at ``path``, bucketed by ``series_key`` and sorted by ``series_key`` and ``date``."""
    spark = df.sparkSession
    layout = {
        "series": series_key,
        "buckets": num_buckets,
        "columns": df.schema.toNullable().toDDL(),
    }
    name, location = _resolve_catalog_entry(spark, path, layout)
    create_overwrite_writer(df).bucketBy(num_buckets, series_key).sortBy(
        series_key, "date"
    ).saveAsTable(name, "parquet", path=location)
    write_marker(spark, f"{path}/_table.json", layout)
    return spark.table(name)


def open_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read the bucketed table at ``path``, registering it in the session's catalog if needed."""
    layout = _read_layout(spark, path)
    name, location = _resolve_catalog_entry(spark, path, layout)
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {name} ({layout["columns"]}) USING parquet
        CLUSTERED BY ({layout["series"]}) SORTED BY ({layout["series"]}, date) INTO {layout["buckets"]} BUCKETS
        LOCATION {literal(location)}""")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def join_bucketed(spark: SparkSession, left_path: str, right_path: str) -> DataFrame:
    """Inner join two tables on series key and date using a bucketed sort-merge join.

    The result is bound to a separate session whose config is unsuitable for joins on skewed keys. Write it out before
    applying further transformations.
    """
    session = derive_session(spark, _BUCKETED_JOIN_CONF)
    join_keys = [_read_layout(spark, left_path)["series"], "date"]
    return (
        open_bucketed(session, left_path)
        .hint("merge")
        .join(open_bucketed(session, right_path), join_keys)
    )


def _read_layout(spark: SparkSession, path: str) -> dict:
    if not (layout := read_marker(spark, f"{path}/_table.json")):
        raise FileNotFoundError(f"there is no complete table at {path}")
    return layout


def _resolve_catalog_entry(
    spark: SparkSession, path: str, layout: dict
) -> tuple[str, str]:
    """Return the table's catalog name and location. The name changes with the layout to prevent stale entries."""
    location = files.qualify_path(spark, path)
    digest = hashlib.sha256(
        json.dumps([location, layout], sort_keys=True).encode()
    ).hexdigest()
    return f"tickerloom_{digest[:20]}", location
