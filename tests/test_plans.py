"""Physical plans keep their scale properties: pushdown, pruning, few exchanges, no Python."""

import re

import pytest

from balancekeeper.plans import ledger


def plan_text(df) -> str:
    """The executed plan; after a run, only its final (adaptive) part."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def formatted(df) -> str:
    return df._sc._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")


def test_balances_push_filters_prune_columns_and_stay_in_the_jvm(spark, sf001):
    df = ledger.account_balances(spark, sf001)
    text = formatted(df)
    assert "PushedFilters: [In(transaction_type, [DEPOSIT,OPENING,WITHDRAW]), IsNotNull(customer_id)" in text
    read_schema = re.search(r"ReadSchema: (struct<[^\n]*>)", text).group(1)
    assert "log_time" not in read_schema
    assert "Python" not in text and "ArrowEval" not in text
    # One exchange to drop redeliveries, one (after partial sums) by customer.
    assert text.count("Exchange (") == 2
    assert "SortAggregate" not in text


def test_running_balances_shuffle_the_log_once(spark, sf001):
    df = ledger.running_balances(spark, sf001)
    df.collect()
    text = plan_text(df)
    assert "ReusedExchange" in text
    shuffles = [ln for ln in text.splitlines() if "REPARTITION_BY_COL" in ln and "ReusedExchange" not in ln]
    assert len(shuffles) == 1
    assert "windowspecdefinition(customer_id" in text and "_bucket" in text


def test_top_balances_use_a_per_task_top_k(spark, sf001):
    text = formatted(ledger.top_balances(spark, sf001, k=10))
    assert "TakeOrderedAndProject" in text


def test_heavy_hitters_total_is_a_scalar_subquery(spark, sf001):
    text = formatted(ledger.heavy_hitter_customers(spark, sf001))
    assert "Subquery" in text and "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_event_time_repair_splits_log_partitions_into_ranges(spark, sf001):
    text = formatted(ledger.repair_event_time(spark, sf001))
    assert re.search(r"hashpartitioning\(part#\d+, _range#\d+", text)


JVM_ONLY = ["monthly_statements", "running_balances", "overdraft_episodes", "daily_closing_balances",
            "ledger_total_daily", "customer_activity", "fraud_summary_daily", "offset_gaps",
            "out_of_order_rows", "repair_event_time", "heavy_hitter_customers", "balance_quantiles"]


@pytest.mark.parametrize("name", JVM_ONLY)
def test_batch_jobs_stay_in_the_jvm(spark, sf001, name):
    text = formatted(getattr(ledger, name)(spark, sf001))
    assert not re.search(r"Python|ArrowEval|MapInPandas|MapInArrow|FlatMapGroupsInPandas", text)
