"""Plan shape: no pairing joins anywhere, pruned and filtered scans where a
job needs few columns."""

import pytest

from berth.plans import evaluation, preparation, profiling
from conftest import dataset
from test_reference_sql import JOBS

PAIRING = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_pairing_joins(spark, name):
    plan = plan_text(JOBS[name](spark, dataset("sf0.001")))
    assert not any(op in plan for op in PAIRING), plan


@pytest.mark.parametrize("job, columns", [
    (profiling.label_counts, {"Survived"}),
    (profiling.label_by_sex_counts, {"Survived", "Sex"}),
])
def test_scans_read_only_needed_columns(spark, job, columns):
    plan = plan_text(job(spark, dataset("sf0.001")))
    read = plan[plan.index("ReadSchema: struct<") + len("ReadSchema: struct<"):].split(">")[0]
    assert {field.split(":")[0] for field in read.split(",")} == columns


def test_clean_rows_skip_free_text_columns(spark):
    plan = plan_text(preparation.training_label_mean(spark, dataset("sf0.001")))
    read = plan[plan.index("ReadSchema: struct<"):].split("\n")[0]
    assert "PassengerId:bigint,Survived:int,Pclass:int,Sex:string" in read and "Name" not in read


def test_clean_filters_reach_the_scan(spark):
    plan = plan_text(evaluation.tree_predict(spark, dataset("sf0.001")))
    assert "PushedFilters: [IsNotNull(Survived)" in plan


def test_run_summary_aggregates_partially(spark):
    from berth.operators import history
    from berth.plans import common
    plan = plan_text(history.run_summary(common.read(spark, dataset("sf0.001"), "run_log")))
    assert "partial_max_by" in plan
