"""Test limits on task counts, shuffles and data size for exports, panels and models."""

import math
import uuid
from collections.abc import Callable
from unittest import mock

import pyarrow as pa
import pytest
from tickerloom.operators import deliveries
from tickerloom.session import derive_session
from tickerloom.sources.outputs import OutputFolder
from tickerloom.streaming.landed import append_new_files, read_stacked_bars

TASK_PER_PATH_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "10000"
}


def max_tasks_per_stage(spark, action: Callable[[], object]) -> int:
    """Run ``action`` and return the maximum task count of the stages it triggers from any thread."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def run_marker_job() -> int:
        sc.setLocalProperty("spark.jobGroup.id", group_id := uuid.uuid4().hex)
        spark.range(1).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return max(tracker.getJobIdsForGroup(group_id))

    start_id = run_marker_job()
    _ = action()
    end_id = run_marker_job()
    stages = (
        tracker.getStageInfo(stage)
        for job in range(start_id, end_id)
        for stage in tracker.getJobInfo(job).stageIds
    )
    return max(stage.numTasks for stage in stages if stage)


def run_and_capture_saved(job: Callable, *args, **kwargs) -> tuple:
    """Run a job and return its result along with the DataFrames it saved, keyed by output name."""
    with mock.patch.object(
        OutputFolder, "save", autospec=True, side_effect=OutputFolder.save
    ) as save_spy:
        return job(*args, **kwargs), {
            call.args[1]: call.args[2] for call in save_spy.call_args_list
        }


def test_append_new_files_does_not_launch_one_task_per_file(spark, tmp_path):
    (tmp_path / "watched").mkdir()
    for index in range(200):
        (tmp_path / "watched" / f"{index}.csv").write_text("Date,Close\n2023-01-02,5\n")
    session = derive_session(spark, TASK_PER_PATH_CONF)
    output = OutputFolder(spark, tmp_path / "output")
    max_tasks = max_tasks_per_stage(
        spark, lambda: append_new_files(session, str(tmp_path / "watched"), output)
    )
    assert (
        max_tasks <= 2 * spark.sparkContext.defaultParallelism
        and read_stacked_bars(output).count() == 200
    )


@pytest.mark.parametrize(("nameable", "others"), [(1000, 20), (0, 5)])
def test_hot_ticker_is_deduplicated_before_repartitioning(
    spark, monkeypatch, nameable, others
):
    monkeypatch.setattr(deliveries, "MAX_SOUGHT_TICKERS", nameable)
    log_df = spark.range(30_000).selectExpr(
        "id", "IF(id < 20, 'quiet', 'busy') AS ticker", "id % 5 AS date"
    )
    repartitioned_df = deliveries.repartition_by_ticker(log_df, ["id"])
    assert sorted(row.id for row in repartitioned_df.collect()) == [
        *range(20 - others, 20),
        *range(29_995, 30_000),
    ]
