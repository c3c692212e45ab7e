"""Tests that results are unchanged when shuffle files are lost mid-job, as happens on executor failure."""

import threading
from contextlib import contextmanager

import corpus_pipeline
from graftline.llm import queries
from tests.compare import collect_sorted_tuples

JOBS_BETWEEN_FAILURES = 5


@contextmanager
def losing_shuffles(spark):
    """Unregister all shuffle outputs every few jobs. Yield a list that is filled with the retried stages on exit."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()
    failure_job_ids = [-JOBS_BETWEEN_FAILURES]
    retried_stages = []

    def inject_failures():
        while not stop_event.wait(0.001):
            if (
                job_id := max(status_tracker.getActiveJobsIds(), default=-1)
            ) >= failure_job_ids[-1] + JOBS_BETWEEN_FAILURES:
                map_output_tracker.removeOutputsOnHost(
                    spark._jsc.sc().env().blockManager().blockManagerId().host()
                )
                failure_job_ids.append(job_id)

    thread = threading.Thread(target=inject_failures)
    thread.start()
    try:
        yield retried_stages
    finally:
        stop_event.set()
        thread.join()
    jobs = filter(
        None,
        map(
            status_tracker.getJobInfo,
            range(failure_job_ids[1], failure_job_ids[-1] + JOBS_BETWEEN_FAILURES),
        ),
    )
    stages = filter(
        None,
        (
            status_tracker.getStageInfo(stage_id)
            for job in jobs
            for stage_id in job.stageIds
        ),
    )
    retried_stages.extend(stage for stage in stages if stage.currentAttemptId)


def test_results_are_unchanged_after_shuffle_file_loss(spark, data_root):
    def run_jobs():
        jobs = (
            corpus_pipeline.run,
            queries.near_duplicate_embeddings,
            queries.nearest_neighbours,
        )
        return [
            collect_sorted_tuples(job(spark, str(data_root / "sf0.001")))
            for job in jobs
        ]

    expected = run_jobs()
    with losing_shuffles(spark) as retried_stages:
        assert run_jobs() == expected
    assert retried_stages
