"""Helpers for collecting Spark job metrics in scalability tests."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark import Accumulator, SparkJobInfo
from pyspark.sql import DataFrame, SparkSession


@dataclass
class JobMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    rows_written: int = 0


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[JobMetrics]:
    """On exit, sum the stage metrics of all jobs started during the block, from any thread."""
    jvm_sc = spark.sparkContext._jsc.sc()
    metrics = JobMetrics()
    first_job_id = jvm_sc.dagScheduler().numTotalJobs()
    yield metrics
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, jvm_sc.dagScheduler().numTotalJobs())
    jobs = filter(None, map(spark.sparkContext.statusTracker().getJobInfo, job_ids))
    stages = {
        s.stageId(): s
        for job in jobs
        for s in _get_job_stages(job, jvm_sc.statusStore())
    }
    for stage in stages.values():
        metrics.rows_read += stage.inputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        metrics.rows_written += stage.outputRecords()


def _get_job_stages(job: SparkJobInfo, status_store: JavaObject) -> list[JavaObject]:
    """Return the last attempt of each of a job's stages.

    In long sessions the status store evicts skipped stages first. Those may be
    missing, but every completed stage must still be present.
    """
    stages = []
    for stage_id in job.stageIds:
        try:
            stages.append(status_store.lastStageAttempt(stage_id))
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getName()
                != "java.util.NoSuchElementException"
            ):
                raise
    n_complete = sum(stage.status().name() == "COMPLETE" for stage in stages)
    assert n_complete >= status_store.job(job.jobId).numCompletedStages()
    return stages


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read
