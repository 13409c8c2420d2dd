"""Large logs are sorted in tasks of bounded size, with the same results."""

import pytest

from balancekeeper.operators import fold, records
from balancekeeper.operators.history import transaction_history
from balancekeeper.plans import ledger
from balancekeeper.plans.common import txn_log


def plan(df):
    return df._jdf.queryExecution().toString()


def exchanged_rows(df):
    """Rows that each exchange of an executed plan wrote, the largest first."""
    def nodes(node):
        kind, children = node.getClass().getSimpleName(), node.children()
        if kind == "ShuffleExchangeExec":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if kind == "AdaptiveSparkPlanExec":
            yield from nodes(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            yield from nodes(node.plan())
        for i in range(children.size()):
            yield from nodes(children.apply(i))
    return sorted(nodes(df._jdf.queryExecution().executedPlan()), reverse=True)


@pytest.mark.parametrize("name", ["running_balances", "ordered_double_fold", "out_of_order_rows", "repair_event_time"])
def test_tasks_grow_with_the_log(spark, sf001, monkeypatch, name):
    job = getattr(ledger, name)
    small = job(spark, sf001)
    monkeypatch.setattr(records, "ROWS_PER_TASK", 2000)
    large = job(spark, sf001)
    assert "REPARTITION_BY_NUM" not in plan(small) and "REPARTITION_BY_NUM" in plan(large)
    assert sorted(map(repr, small.collect())) == sorted(map(repr, large.collect()))


def test_overdraft_episodes_are_the_same_in_more_tasks(spark, sf001, monkeypatch):
    small = ledger.overdraft_episodes(spark, sf001).collect()
    monkeypatch.setattr(records, "ROWS_PER_TASK", 2000)
    assert set(ledger.overdraft_episodes(spark, sf001).collect()) == set(small)


def test_a_customers_fold_gets_hours_not_records(spark, sf001, monkeypatch):
    counts, fold_records = [], fold.fold_records

    def counted(rows, *args, **options):
        counts.append(rows.groupBy("customer_id").count().agg({"count": "max"}).first()[0])
        return fold_records(rows, *args, **options)
    monkeypatch.setattr(fold, "fold_records", counted)
    log = txn_log(spark, sf001)
    fold.ordered_fold(log).count()
    most = records.one_per_position(records.counted_records(log)).groupBy("customer_id").count().agg({"count": "max"}).first()[0]
    assert counts[0] < most


def test_history_moves_the_log_once(spark, sf001):
    history = transaction_history(txn_log(spark, sf001))
    history.collect()
    assert "ReusedExchange" in plan(history)


def test_history_sends_totals_only_of_hours_with_records(spark):
    """Two customers with a withdrawal every third hour: one row of totals for each of these hours is dealt on."""
    log = spark.range(200).selectExpr(
        "0 AS part", "id AS seq", "timestamp_seconds(1767571200 + id * 10800) AS log_time", "'WITHDRAW' AS transaction_type",
        "string(id % 2) AS customer_id", "1.0D AS amount", "false AS is_fraud", "timestamp_seconds(0) AS transaction_time")
    history = transaction_history(log)
    history.collect()
    dealt, *totals = exchanged_rows(history)
    assert dealt == 600 and set(totals) == {200}
