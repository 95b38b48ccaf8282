"""Compare each plan that has a SQL equivalent with that SQL, on the sample tables and on a dirty copy."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import LARGE_SCALE_CONF, assert_matches_sql, get_physical_plan
from varve.plans import get_all_plans

PLANS = get_all_plans()
SQL_BY_PLAN = {
    name: statement
    for name, plan in PLANS.items()
    if (statement := getattr(inspect.getmodule(plan), f"{name.upper()}_SQL", None))
}
CONF_BY_DATASET = {
    "sample": {},
    "rough": LARGE_SCALE_CONF | {"spark.sql.session.timeZone": "America/St_Johns"},
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, rough_dir):
    """Run the selected comparisons concurrently in separate sessions, since a single one leaves cores idle."""
    dir_by_dataset = {"sample": sample_dir, "rough": rough_dir}

    def compare_with_sql(name, tables):
        session = spark.newSession()
        for key, value in CONF_BY_DATASET[tables].items():
            session.conf.set(key, value)
        result_df = PLANS[name](session, dir_by_dataset[tables])
        assert_matches_sql(result_df, dir_by_dataset[tables], SQL_BY_PLAN[name])
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython",
            get_physical_plan(result_df),
        )

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(compare_with_sql, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", CONF_BY_DATASET)
@pytest.mark.parametrize("name", SQL_BY_PLAN)
def test_plan_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


def test_sql_comparison_detects_wrong_value(spark, tiny_dir):
    result_df = PLANS["retention_curve"](spark, tiny_dir)
    perturbed_df = result_df.withColumn("pct_active", result_df.pct_active * 1.000001)
    with pytest.raises(AssertionError):
        assert_matches_sql(perturbed_df, tiny_dir, SQL_BY_PLAN["retention_curve"])


def test_only_property_tested_plans_lack_reference_sql():
    assert PLANS.keys() - SQL_BY_PLAN.keys() == {
        "approx_session_quantiles",
        "approx_unique_visitors",
        "events_layout_comparison",
        "events_sorted_export",
        "match_layout_comparison",
        "user_return_model",
    }
