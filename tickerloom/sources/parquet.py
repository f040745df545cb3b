"""Parquet writers for overwritten tables and append-only landing logs."""

from pyspark.sql import DataFrame, DataFrameWriter


def create_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Create a Parquet writer that overwrites the whole target, regardless of the session's partition overwrite mode.

    Dictionary encoding is disabled for doubles to save time, since rates and z-scores rarely repeat. Zstandard
    compression compensates where they do, such as when a ticker's rows are duplicated for each of its universes.
    """
    dictionary_options = {
        f"parquet.enable.dictionary#{name}": True
        for name, dtype in df.dtypes
        if "double" not in dtype
    }
    options = {
        "partitionOverwriteMode": "static",
        "parquet.enable.dictionary": False,
        **dictionary_options,
    }
    return df.write.mode("overwrite").options(compression="zstd", **options)


def append_to_log(df: DataFrame, path: str, series_column: str) -> None:
    """Append records to a landing log, with a Bloom filter on ``series_column`` in every row group.

    Each import spans the whole key range, so min/max statistics prune few row groups. Bloom filters let a read of
    one series skip the row groups that do not contain it, and sorting clusters each series into few row groups.
    """
    options = {
        f"parquet.bloom.filter.enabled#{series_column}": True,
        "parquet.bloom.filter.adaptive.enabled": True,
        f"parquet.bloom.filter.candidates.number#{series_column}": 10,
        # Parquet omits the Bloom filter for dictionary-encoded columns.
        f"parquet.enable.dictionary#{series_column}": False,
    }
    df.sortWithinPartitions(series_column).write.options(**options).parquet(
        path, mode="append"
    )
