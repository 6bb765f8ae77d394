"""Fault injection for running Spark jobs."""

import threading
from contextlib import contextmanager

# Spark aborts a stage after repeated failures, so let jobs make progress between faults.
JOBS_BETWEEN_FAILURES = 4


@contextmanager
def losing_shuffle_output(spark):
    """Drop all map output every few jobs. Yield a list that records a job ID for each fault."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    fault_job_ids = []

    def inject_faults() -> None:
        while not stop_event.wait(0.05):
            oldest_job_id = min(tracker.getActiveJobsIds(), default=None)
            if oldest_job_id is not None and (
                not fault_job_ids
                or oldest_job_id >= fault_job_ids[-1] + JOBS_BETWEEN_FAILURES
            ):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                fault_job_ids.append(oldest_job_id)

    injector_thread = threading.Thread(target=inject_faults)
    injector_thread.start()
    try:
        yield fault_job_ids
    finally:
        stop_event.set()
        injector_thread.join()
