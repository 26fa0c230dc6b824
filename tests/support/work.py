"""Capture shuffle and memory metrics for the Spark stages run by a block of code."""

import uuid
from contextlib import contextmanager
from typing import NamedTuple


class StageMetrics(NamedTuple):
    tasks: int
    shuffled_bytes: int
    # Peak execution memory, summed across all tasks in the stage.
    memory_bytes: int
    shuffled_rows: int


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with metrics for the stages run inside the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Skipped stages may already have been evicted from Spark's status store.
    for stage in map(
        status_store.lastStageAttempt, filter(tracker.getStageInfo, sorted(stage_ids))
    ):
        metrics = (
            stage.shuffleWriteBytes(),
            stage.peakExecutionMemory(),
            stage.shuffleWriteRecords(),
        )
        stages.append(StageMetrics(stage.numCompleteTasks(), *metrics))


def shuffled_bytes(stages):
    return sum(stage.shuffled_bytes for stage in stages)
