"""Helpers for aggregating stage metrics across Spark jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    """Totals for the jobs run in a block. Input includes file, cache and checkpoint reads."""

    jobs: int = 0
    input_rows: int = 0
    shuffled_rows: int = 0
    written_rows: int = 0
    shuffled_bytes: int = 0
    written_bytes: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield a JobMetrics instance that is populated when the block exits."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = JobMetrics()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, jvm_context.dagScheduler().numTotalJobs())
    tracker = spark.sparkContext.statusTracker()
    metrics.jobs = len(job_ids)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Long sessions evict stages from the status store. Skipped stages, which did no work, go first.
    retained_stage_ids = list(filter(tracker.getStageInfo, stage_ids))
    num_skipped = sum(
        jvm_context.statusStore().job(job_id).numSkippedStages() for job_id in job_ids
    )
    assert len(retained_stage_ids) + num_skipped >= len(
        stage_ids
    ), "stages that ran have been forgotten"
    for stage_id in retained_stage_ids:
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        metrics.input_rows += stage.inputRecords()
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.written_rows += stage.outputRecords()
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        metrics.written_bytes += stage.outputBytes()
