"""Fixtures for the corpus operator tests."""

import pytest


@pytest.fixture
def no_python_tasks(spark):
    """Fail the test if any of its queries evaluates Python on the executors."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
            status_store.executionsList()
        )
        return {execution.executionId(): execution for execution in executions}

    previous_executions = get_executions()
    yield
    plans = [
        execution.physicalPlanDescription()
        for key, execution in get_executions().items()
        if key not in previous_executions
    ]
    assert plans
    assert not [
        node for node in ("EvalPython", "InArrow", "InPandas") if node in "".join(plans)
    ]
