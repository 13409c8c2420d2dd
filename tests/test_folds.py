"""Ordered folds with a caller's start value and rule, in batch and as a stream."""

import collections
import decimal
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from balancekeeper.operators.fold import by_record, fold_records
from balancekeeper.operators.records import counted_records, one_per_position
from balancekeeper.runtime import table_path


def counted(spark, data):
    rows = one_per_position(counted_records(spark.read.parquet(table_path(data, "txn_log")))).collect()
    return sorted(rows, key=lambda r: (r.log_time, r.part, r.seq))


def under_limit(rows, lowest):
    balances, expected = collections.defaultdict(decimal.Decimal), {}
    for r in rows:
        refused = r.transaction_type == "WITHDRAW" and r.amount > 0 and balances[r.customer_id] + r.signed < lowest
        if not refused:
            balances[r.customer_id] += r.signed
        expected[r.part, r.seq] = (r.customer_id, not refused, float(balances[r.customer_id]))
    return expected


def result(df):
    rows = df.collect()
    found = {(r.part, r.seq): (r.customer_id, r.accepted, r.balance) for r in rows}
    assert len(found) == len(rows)
    return found


def test_fold_takes_opening_values_and_crosses_arrow_batches(spark):
    rows = spark.range(1000).select(F.when(F.col("id") % 3 == 0, "b").otherwise("a").alias("k"), "id")
    opening = spark.createDataFrame([("a", 7.0), ("c", 5.0)], "k string, value double")
    largest = by_record(lambda value, number: max(value, float(number % 500)), "id")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    try:
        last = fold_records(rows, "k", largest, -1.0, opening, ["id"], "double", last_only=True).collect()
        each = fold_records(rows, "k", largest, -1.0, opening, ["id"], "double").orderBy("id").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert {r.k: r.after for r in last} == {"a": 499.0, "b": 499.0, "c": 5.0}
    assert len(each) == 1000 and [(r.before, r.after) for r in each[:3]] == [(-1.0, 0.0), (7.0, 7.0), (7.0, 7.0)]
