"""JSON marker files that record the completion of a step."""

import json

from pyspark.sql import SparkSession

from tickerloom.sources import files


def write_marker(spark: SparkSession, path: str, metadata: dict) -> None:
    """Create or overwrite the marker file."""
    files.write_bytes(spark, path, json.dumps(metadata).encode())


def read_marker(spark: SparkSession, path: str) -> dict | None:
    """Return the marker's metadata, or ``None`` if the file is missing or was truncated by an interrupted write."""
    if not files.exists(spark, path):
        return None
    try:
        return json.loads(files.read_bytes(spark, path))
    except json.JSONDecodeError:
        return None
