import threading
from functools import partial

import pytest

from fedstar.concurrency import once, run_concurrently


class CallRecorder:
    def __init__(self):
        self.calls = []

    @once
    def inverse(self, number):
        self.calls.append(number)
        return 1 / number


def test_tasks_run_concurrently_and_inherit_job_group(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=60)

    def get_job_group(label):
        barrier.wait()
        return label, sc.getLocalProperty("spark.jobGroup.id")

    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(
            spark, partial(get_job_group, 1), partial(get_job_group, 2)
        ) == [(1, "nightly"), (2, "nightly")]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_once_caches_results_and_exceptions_across_callers(spark):
    recorder = CallRecorder()
    assert run_concurrently(
        spark, *(partial(recorder.inverse, n) for n in (2, 4, 2, 2))
    ) == [0.5, 0.25, 0.5, 0.5]
    for _ in range(2):
        with pytest.raises(ZeroDivisionError):
            recorder.inverse(0)
    assert sorted(recorder.calls) == [0, 2, 4]
