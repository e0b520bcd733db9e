"""Capture the physical plans that Spark executes."""

from contextlib import contextmanager


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the plans of the block's most recent actions."""
    previous, plans = _plans_by_id(spark), []
    yield plans
    plans.extend(
        plan for exec_id, plan in _plans_by_id(spark).items() if exec_id not in previous
    )


def _plans_by_id(spark):
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    java_executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    runs = (java_executions.apply(index) for index in range(java_executions.size()))
    return {run.executionId(): run.physicalPlanDescription() for run in runs}
