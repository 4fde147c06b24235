"""Collect shuffle write metrics for a block of code from Spark's status store."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is filled on exit with the block's shuffle write ``rows`` and ``bytes``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Stage info may be missing: in a long session, the status store evicts skipped stages first.
        if tracker.getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
            )
