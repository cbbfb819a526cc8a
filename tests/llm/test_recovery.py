"""Test that results are unchanged when a worker and its shuffle output are lost at every step."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tellerline.llm import frames, queries
from tellerline.scale import scratch
from tests.comparing import assert_same_rows, collect_sorted
from tests.llm.corpus import sample_folder

# Spark aborts a stage after four consecutive failed attempts.
LOSSES_PER_STEP = 2


@contextmanager
def losing_the_worker(spark: SparkSession, losses: list[int]) -> Iterator[None]:
    """Simulate losing the only worker as jobs after the first start; add their IDs to `losses`."""
    jvm_context = spark.sparkContext._jsc.sc()
    stop_event = threading.Event()
    host = jvm_context.env().blockManager().blockManagerId().host()

    def inject_worker_loss() -> None:
        tracker = spark.sparkContext.statusTracker()
        seen_job_ids = set()
        while len(seen_job_ids) <= LOSSES_PER_STEP and not stop_event.wait(0.01):
            if (job_id := max(tracker.getActiveJobsIds(), default=None)) not in {
                None,
                *seen_job_ids,
            }:
                if seen_job_ids:
                    jvm_context.dagScheduler().workerRemoved(
                        "worker", host, "lost for the test"
                    )
                    losses.append(job_id)
                seen_job_ids.add(job_id)

    injector_thread = threading.Thread(target=inject_worker_loss)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()


@pytest.mark.parametrize(
    "query",
    [
        queries.deduplicated_lines,
        queries.language_model_scores,
        queries.deduplicated_passages,
        queries.source_mix,
        queries.exact_duplicates,
        queries.near_duplicate_groups,
    ],
)
def test_results_are_unchanged_after_worker_loss(spark, monkeypatch, query):
    expected = collect_sorted(query(spark, sample_folder()))
    losses = []

    def pin_with_worker_loss(df, *args, **metrics):
        with losing_the_worker(spark, losses):
            return scratch.pin(df, *args, **metrics)

    monkeypatch.setattr(frames, "pin", pin_with_worker_loss)
    assert_same_rows(query(spark, sample_folder()), expected)
    if not losses:
        pytest.skip("Every job ended before the worker could be lost")
