"""Batches, corrupt messages and large amounts that must neither stop a job nor lose a record."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from balancekeeper.operators.fold import ordered_fold
from balancekeeper.runtime import job_dir
from balancekeeper.sources.files import write_once

T0 = dt.datetime(2026, 1, 5)


def test_failed_write_can_be_retried_and_foreign_batches_are_refused(spark):
    path = job_dir(spark, "retry") + "/batch_id=0"
    broken = spark.range(4).select(F.raise_error(F.lit("stop")).cast("string").alias("x"))
    with pytest.raises(Exception, match="stop"):
        write_once(spark, broken.write, path, source="a")
    rows = spark.range(4)
    assert write_once(spark, rows.write, path, source="a")
    assert not write_once(spark, rows.write, path, source="a")
    with pytest.raises(ValueError):
        write_once(spark, rows.write, path, source="b")
    assert spark.read.parquet(path).count() == 4


def test_ordered_fold_adds_strictly_in_order(spark):
    """Amounts whose sum depends on the order, for a customer that spans many Arrow batches."""
    amounts = [1e16, 1.0, 0.1, 3.3, 1e-3] * 60
    rows = [(i % 5, i, T0 + dt.timedelta(seconds=i), "DEPOSIT", who, a * scale, False, T0)
            for who, scale in (("a", 1.0), ("b", 0.7), ("c", float("inf"))) for i, a in enumerate(amounts)]
    log = spark.createDataFrame(rows, "part int, seq long, log_time timestamp, transaction_type string, "
                                      "customer_id string, amount double, is_fraud boolean, transaction_time timestamp")
    expected = {}
    for r in rows:
        expected[r[4]] = expected.get(r[4], 0.0) + r[5]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {r.customer_id: r.amount for r in ordered_fold(log).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == expected
