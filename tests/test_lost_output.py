"""Test that order-dependent jobs return the same result when shuffle output is lost mid-run."""

import threading
from contextlib import contextmanager

import pytest

from skillpanel.catalog import JOBS
from tests.comparison import assert_same_table, run_sql
from tests.test_definitions import DEFINITIONS


@contextmanager
def losing_shuffle_output(spark, at_stages):
    """Simulate executor loss: drop all map output as the n-th stage starts, for n in at_stages."""
    sc = spark.sparkContext
    spark_env = sc._jsc.sc().env()
    stop_event = threading.Event()
    seen_stage_ids = set()
    pending_stages = sorted(at_stages)

    def inject_failures():
        while pending_stages and not stop_event.wait(0.002):
            seen_stage_ids.update(sc.statusTracker().getActiveStageIds())
            if len(seen_stage_ids) >= pending_stages[0]:
                pending_stages.pop(0)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    injector_thread = threading.Thread(target=inject_failures)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()
    assert len(pending_stages) < len(at_stages), "no output was lost"


@pytest.mark.parametrize(
    "name",
    ["panel_occupation_type", "running_wage_moments", "skill_counts_ordered_export"],
)
def test_result_is_unchanged_by_stage_recomputation(
    spark, messy_dir, as_on_a_cluster, name
):
    with losing_shuffle_output(spark, at_stages=(2, 4, 6)):
        result = JOBS[name](spark, messy_dir).toArrow()
    assert_same_table(result, run_sql(messy_dir, DEFINITIONS[name]))
