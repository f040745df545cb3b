"""Output, scratch and checkpoint locations for jobs."""

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from tickerloom.session import derive_session
from tickerloom.sources.bucketed import save_bucketed
from tickerloom.sources.changes import ChangeTable
from tickerloom.sources.parquet import create_overwrite_writer


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickerloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/tickerloom-{uuid.uuid4().hex}"


def checkpoint_to_shared_folder(rows: DataFrame) -> DataFrame:
    """Checkpoint the rows to the shared folder, truncating lineage and preserving partitioning and order."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = get_shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


class OutputFolder:
    """A job's output folder, with one subfolder per table. Defaults to a new scratch path in the shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def table(
        self, name: str, schema: StructType | str, key_columns: Sequence[str]
    ) -> ChangeTable:
        """Open the named table for upserts."""
        return ChangeTable(self.spark, self.path(name), schema, key_columns)

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the named table and read it back.

        Downstream steps then read from shared storage, so losing an executor never recomputes upstream work.
        """
        create_overwrite_writer(rows).parquet(self.path(name))
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def save_in_portions(
        self, name: str, rows: DataFrame, rows_per_task: int
    ) -> DataFrame:
        """Save a table and read it back with at most ``rows_per_task`` rows per task.

        Use this for rows that are far larger in memory than on disk, since Spark sizes tasks by bytes on disk. The
        result belongs to a derived session that reads one file per task.
        """
        create_overwrite_writer(rows).option(
            "maxRecordsPerFile", rows_per_task
        ).parquet(self.path(name))
        file_per_task_conf = {
            "spark.sql.files.openCostInBytes": self.spark.conf.get(
                "spark.sql.files.maxPartitionBytes"
            )
        }
        return (
            derive_session(self.spark, file_per_task_conf)
            .read.schema(rows.schema)
            .parquet(self.path(name))
        )

    def save_observed(
        self, name: str, rows: DataFrame, *metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Save a table and return it with the aggregate metrics observed during the write.

        The write runs in an isolated session. In Spark 4.1, a session that has used an ``Observation`` is no longer
        serializable, and neither are the MLlib models fitted in it.
        """
        view_name = f"tickerloom_{uuid.uuid4().hex}"
        observation = Observation()
        rows.createGlobalTempView(view_name)
        try:
            isolated_df = derive_session(self.spark, {}).table(
                f"{self.spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
            )
            return (
                self.save(name, isolated_df.observe(observation, *metrics)),
                observation.get,
            )
        finally:
            self.spark.catalog.dropGlobalTempView(view_name)

    def save_series(
        self, name: str, rows: DataFrame, buckets: int, series: str = "ticker"
    ) -> DataFrame:
        """Save rows already partitioned by ``series`` as a bucketed table; see ``sources.bucketed``."""
        return save_bucketed(rows, self.path(name), series, buckets)
