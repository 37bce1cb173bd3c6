"""Collect task metrics for the Spark jobs run within a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass
class QueryMetrics:
    driver_bytes: int = 0
    shuffled_rows: int = 0


@contextmanager
def costs(spark: SparkSession) -> Iterator[QueryMetrics]:
    """Yield a ``QueryMetrics`` that is populated when the ``with`` block exits."""
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    metrics = QueryMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for stage_id in {
        job_stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for job_stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = status_store.lastStageAttempt(stage_id)
            metrics.driver_bytes += stage.resultSize()
            metrics.shuffled_rows += stage.shuffleWriteRecords()
