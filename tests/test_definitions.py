"""Test that every job with a SQL definition matches it exactly on messy input tables."""

import pytest

from skillpanel.catalog import JOBS
from skillpanel.definitions import definition
from skillpanel.plans import panel_definitions
from tests.comparison import assert_same_table, run_sql


def _get_sql_definition(job_name):
    try:
        return definition(JOBS[job_name].__module__.rpartition(".")[0], job_name)
    except FileNotFoundError:
        return getattr(panel_definitions, job_name.upper(), None)


DEFINITIONS = {name: sql for name in JOBS if (sql := _get_sql_definition(name))}


def test_sql_definitions_are_discovered():
    assert len(DEFINITIONS) >= 54


@pytest.fixture
def executed_plans(spark):
    """Return a function that lists the test's physical plans, including materialized steps."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    first_execution_id = get_latest_execution_id() + 1
    return lambda: [
        status_store.execution(execution_id).get().physicalPlanDescription()
        for execution_id in range(first_execution_id, get_latest_execution_id() + 1)
    ]


@pytest.mark.parametrize("name", DEFINITIONS)
def test_job_matches_sql_definition(spark, messy_dir, executed_plans, name):
    assert_same_table(
        JOBS[name](spark, messy_dir), run_sql(messy_dir, DEFINITIONS[name])
    )
    plans = "".join(executed_plans())
    assert messy_dir in plans
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert operator not in plans


@pytest.mark.parametrize(
    "name",
    [
        "panel_advertised_wages",
        "predicted_wage_summary",
        "running_wage_moments",
        "skill_counts_ordered_export",
        "wage_percentiles",
    ],
)
def test_result_is_independent_of_partitioning(spark, messy_dir, as_on_a_cluster, name):
    assert_same_table(
        JOBS[name](spark, messy_dir), run_sql(messy_dir, DEFINITIONS[name])
    )
