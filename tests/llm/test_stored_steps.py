"""Test that concurrent steps restore the Spark session config."""

from threading import Event

import pytest

from offercast.llm.tasks import _SHUFFLE_CLEANUP_CONF, materialize_step
from offercast.runtime import run_in_parallel
from tests.support import InjectedFailure


def test_config_is_restored_only_after_last_concurrent_step_finishes(spark):
    first_started = Event()
    second_started = Event()
    first_finished = Event()

    def first_step():
        first_started.set()
        assert second_started.wait(60)
        return spark.range(1)

    def second_step():
        second_started.set()
        assert first_finished.wait(60)
        assert spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true"
        return spark.range(2)

    def run_first():
        materialize_step(spark, "first", first_step)
        first_finished.set()

    def run_second():
        assert first_started.wait(60)
        materialize_step(spark, "second", second_step)

    run_in_parallel(spark, run_first, run_second)
    assert spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false"


def test_config_is_restored_after_step_failure(spark):
    def failing_step():
        raise InjectedFailure

    with pytest.raises(InjectedFailure):
        materialize_step(spark, "failing", failing_step)
    assert spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false"
