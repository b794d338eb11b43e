"""Collect input and shuffle metrics for the Spark jobs triggered by an action."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class JobMetrics(NamedTuple):
    rows_read: int
    largest_shuffle: int
    rows_shuffled: int
    bytes_read: int


def measure_job_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> JobMetrics:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages = list(map(jvm_sc.statusStore().lastStageAttempt, stage_ids))
    return JobMetrics(
        sum(stage.inputRecords() for stage in stages),
        max(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.inputBytes() for stage in stages),
    )
