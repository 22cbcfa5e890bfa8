"""Helpers for collecting task-reported metrics from the Spark jobs that an action triggers."""

import uuid
from collections.abc import Callable


def collect_stage_metrics(spark, action: Callable[[], object]) -> list:
    """Run ``action`` and return the metrics of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    # Spark evicts skipped stages from the status store first, so some may be missing.
    return [
        sc._jsc.sc().statusStore().lastStageAttempt(stage)
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    ]


def count_shuffled_rows(spark, action: Callable[[], object]) -> int:
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )
