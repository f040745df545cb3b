"""Merge-on-read tables that append changed rows, so update cost scales with the size of the change."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickerloom.functions.sql import with_columns
from tickerloom.sources import files
from tickerloom.sources.parquet import create_overwrite_writer


class ChangeTable:
    """A plain Parquet table partitioned by ``batch``. Not safe for concurrent jobs.

    A batch's rows for a ``key`` supersede all rows for that key in earlier batches. Retrying an interrupted batch
    overwrites its own partition, so no rows are lost or duplicated. Files are sorted by key to enable data skipping
    on the first key column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
    ):
        self.spark, self.path, self.key = spark, path, key
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        files.make_folder(spark, path)

    def write(self, batch_id: int, changes: DataFrame) -> DataFrame:
        """Write a batch, which may be derived from earlier batches, and return its rows read back from storage."""
        folder = self._folder_of(batch_id)
        create_overwrite_writer(
            changes.select(self.schema.names).sortWithinPartitions(*self.key)
        ).parquet(folder)
        return self.spark.read.schema(self.schema).parquet(folder)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been fully written."""
        return files.exists(self.spark, f"{self._folder_of(batch_id)}/_SUCCESS")

    def next_batch(self) -> int:
        """Return the highest non-empty batch ID plus one, or 1 if the table is empty."""
        return self.changes().selectExpr("coalesce(max(batch), 0) + 1").first()[0]

    def changes(self) -> DataFrame:
        """Return the full change history, including the ``batch`` column."""
        return self.spark.read.schema(
            StructType([*self.schema]).add("batch", "long")
        ).parquet(self.path)

    def current(self, predicate: Column | str = "true") -> DataFrame:
        """Return the latest rows per key among changes matching ``predicate``, which is pushed down to the scan."""
        rank_sql = (
            f"rank() OVER (PARTITION BY {', '.join(self.key)} ORDER BY batch DESC)"
        )
        return (
            with_columns(self.changes().filter(predicate), age=rank_sql)
            .filter("age = 1")
            .select(self.schema.names)
        )

    def _folder_of(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"
