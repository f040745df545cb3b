"""Shared setup and execution helpers for streaming jobs."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickerloom.concurrency import run_concurrently
from tickerloom.plans.market import Market
from tickerloom.session import derive_session
from tickerloom.settings import Study
from tickerloom.sources.bucketed import bucket_count
from tickerloom.sources.changes import ChangeTable
from tickerloom.sources.feeds import stream_log
from tickerloom.sources.markers import read_marker, write_marker
from tickerloom.sources.outputs import OutputFolder
from tickerloom.sources.tables import InputTable

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def run_until_caught_up(
    writer: DataStreamWriter, output: OutputFolder, checkpoint: str = "checkpoint"
) -> None:
    """Run a streaming query from its checkpoint in the output folder until all available data is processed."""
    query = (
        writer.trigger(availableNow=True)
        .option("checkpointLocation", output.path(checkpoint))
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def on_dates_of(changes: DataFrame, table: ChangeTable) -> DataFrame:
    """Return the table's current rows for the dates in ``changes``.

    The distinct dates are bounded by the calendar, so they are safe to collect on the driver.
    """
    return table.current(
        F.col("date").isin(
            [day for (day,) in changes.select("date").distinct().collect()]
        )
    )


class StreamRun:
    """A single run of a streaming job, with its tables, checkpoint and quarantine under ``<output_dir>/<name>``.

    The stored state depends on ``study`` and any other ``settings``, so later runs must use the same values.
    """

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        data_dir: str,
        study: Study,
        output_dir: str | None,
        *settings,
    ):
        self.market = Market(spark, data_dir, study)
        self._settings = {"settings": repr((study, *settings))}
        self.output = OutputFolder(spark, OutputFolder(spark, output_dir).path(name))

    def read(self, batches: int, *logs: InputTable) -> list[DataFrame]:
        """Read landing logs as streams. Their size on the first run permanently sets the number of state partitions."""
        spark = self.market.spark
        data_dir = self.market.data_dir
        inbox = self.output.path("inbox")
        for log in logs:
            log.locate(spark, data_dir)
        self._require_same_settings()
        num_partitions = bucket_count(spark, self.market.input_bytes(*logs))
        session = derive_session(
            spark,
            _ROCKSDB_STATE_CONF | {"spark.sql.shuffle.partitions": str(num_partitions)},
        )
        return run_concurrently(
            session,
            *(
                partial(stream_log, session, data_dir, log, inbox, batches)
                for log in logs
            ),
        )

    def drain(
        self,
        changes: DataFrame,
        table: ChangeTable,
        on_batch_written: Callable[[DataFrame, int], None] | None = None,
        rejected: DataFrame | None = None,
    ) -> None:
        """Write each micro-batch of a streaming aggregate to the table, blocking until all available data is processed.

        ``on_batch_written`` receives the stored rows and the batch ID, so it can reread the rows without accessing the
        state store. A ``rejected`` stream is concurrently appended to the ``rejected`` folder, each row exactly once.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            stored_df = table.write(batch_id, batch_df)
            if on_batch_written:
                on_batch_written(stored_df, batch_id)

        writers = {
            "checkpoint": changes.writeStream.outputMode("update").foreachBatch(
                write_batch
            )
        }
        if rejected is not None:
            quarantine_writer = rejected.writeStream.format("parquet").option(
                "path", self.output.path("rejected")
            )
            writers["rejected_checkpoint"] = quarantine_writer
        query_runners = (
            partial(run_until_caught_up, writer, self.output, checkpoint)
            for checkpoint, writer in writers.items()
        )
        run_concurrently(changes.sparkSession, *query_runners)

    def _require_same_settings(self) -> None:
        spark = self.market.spark
        path = self.output.path("_settings.json")
        if not (stored_settings := read_marker(spark, path)):
            write_marker(spark, path, self._settings)
        elif stored_settings != self._settings:
            raise ValueError(
                f"{self.output.root} began with {stored_settings['settings']}; use another output_dir"
            )
