"""Each job with reference SQL returns exactly what the SQL returns in DuckDB."""

import json

import pytest

from balancekeeper.plans import restatements
from balancekeeper.plans.reference_sql import BY_QUERY, STATEMENT_LINES_SQL
from tests.compare import assert_same, duck

# Whole numbers that may be null, which pandas would turn into doubles.
NULLABLE = {"ms_since_last": "Int64"}

# Bit-for-bit results: no tolerance.
EXACT = {"ordered_double_fold"}


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_statement_lines_match_reference_sql(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    got = restatements.customer_statement_json(spark, data_dir).toPandas()
    assert_same(got.drop(columns="line"), duck(data_dir, STATEMENT_LINES_SQL))
    keys = {"customer_id", "month", "line_no", "log_time", "transaction_type", "amount", "balance"}
    assert all(set(json.loads(line)) == keys for line in got["line"])


# Jobs whose results hold UTC dates or depend on UTC instants, but no timestamp column.
UTC_DAY_JOBS = ["fraud_summary_daily", "late_arrivals", "monthly_statements", "daily_closing_balances",
                "ledger_total_daily", "balance_as_of", "month_end_restatement"]
