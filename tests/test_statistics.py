"""Approximate statistics stay within their stated error; the fraud model ranks well."""

import bisect

import pytest

from balancekeeper.plans import ledger
from tests.compare import duck
from balancekeeper.plans.reference_sql import ACCOUNT_BALANCES_SQL


def _rank_ok(sorted_vals, v, q, slack):
    n = len(sorted_vals)
    lo = bisect.bisect_left(sorted_vals, v)
    hi = bisect.bisect_right(sorted_vals, v)
    return hi > lo and lo - slack * n <= q * n <= hi + slack * n


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_lag_quantiles_within_one_percent_rank(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    got = ledger.event_time_lag_quantiles(spark, data_dir).toPandas()
    lags = duck(data_dir, """
        SELECT CAST(timezone('UTC', log_time) AS DATE) AS day,
               list(epoch_ms(log_time) - epoch_ms(transaction_time) ORDER BY 1) AS lags
        FROM (SELECT DISTINCT ON (part, seq) * FROM txn_log)
        WHERE transaction_time >= TIMESTAMPTZ '1970-01-01 00:00:00+00' GROUP BY 1""")
    exact = {str(r.day)[:10]: sorted(r.lags) for r in lags.itertuples()}
    assert len(got) == len(exact)
    for r in got.itertuples():
        vals = exact[str(r.day)[:10]]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q, 0.01), (r.day, q, v)


def test_distinct_customers_within_five_percent(spark, odd):
    got = ledger.approx_distinct_customers_daily(spark, odd).toPandas()
    exact = duck(odd, """
        SELECT CAST(timezone('UTC', log_time) AS DATE) AS day, COUNT(DISTINCT customer_id) AS n
        FROM txn_log WHERE transaction_type IN ('OPENING', 'WITHDRAW', 'DEPOSIT') AND customer_id IS NOT NULL
          AND amount IS NOT NULL AND is_fraud IS NOT NULL AND transaction_time IS NOT NULL GROUP BY 1""")
    e = {str(r.day)[:10]: r.n for r in exact.itertuples()}
    assert len(got) == len(e)
    for r in got.itertuples():
        assert abs(r.customers - e[str(r.day)[:10]]) <= 0.05 * e[str(r.day)[:10]]


def test_balance_quantiles_within_half_percent_rank(spark, sf001):
    got = ledger.balance_quantiles(spark, sf001).toPandas()
    vals = sorted(duck(sf001, ACCOUNT_BALANCES_SQL).amount.tolist())
    assert got.q.tolist() == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for r in got.itertuples():
        assert _rank_ok(vals, r.value, r.q, 0.005)


def test_fraud_model_ranks_held_out_records(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.sql import functions as F
    scores = ledger.fraud_flag_model(spark, sf001)
    labels = (spark.read.parquet(f"{sf001}/txn_log.parquet").dropDuplicates(["part", "seq"])
              .select("part", "seq", F.col("is_fraud").cast("double").alias("label")))
    joined = scores.join(labels, ["part", "seq"])
    assert scores.count() == joined.count() == scores.select("part", "seq").distinct().count()
    assert joined.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(joined)
    assert auc >= 0.75
