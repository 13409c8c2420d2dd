"""Jobs that maintain topics, log and tables: against brute force, run again, stopped and resumed."""

import collections
import datetime as dt
import decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F
from balancekeeper.plans import ledger
from balancekeeper.runtime import job_dir, table_path
from balancekeeper.schema import LOG_RECORD, MESSAGE
from tests import brute

TRANSACTIONS, BALANCES = "acct-txn-value", "acct-balance-updates-value"


@pytest.fixture(params=["sf0.01", "odd"])
def data(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def read(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet").itertuples()


def signed(record):
    """The exact signed amount of a record that counts, else None."""
    amount = record.get("amount", 0.0)
    if record.get("is_fraud") or amount != amount or abs(amount) >= 1e16:
        return None
    exact = decimal.Decimal(repr(amount))
    if exact != exact.quantize(decimal.Decimal("0.01"), context=decimal.Context(prec=60)):
        return None
    return -exact if record["transaction_type"] == "WITHDRAW" else exact


def halves(spark, data):
    """A folder whose log grows: first half of the records, then all of them."""
    folder, log = job_dir(spark, "growing"), spark.read.schema(LOG_RECORD).parquet(table_path(data, "txn_log"))
    for half in range(2):
        log.filter(F.pmod(F.xxhash64("part", "seq"), F.lit(2)) == half).coalesce(1).write.mode("append").parquet(
            table_path(folder, "txn_log"))
        yield folder, log


def test_archive_of_a_grown_log_holds_every_record(spark, odd):
    out = job_dir(spark, "archive")
    for batch, (folder, log) in enumerate(halves(spark, odd)):
        if batch:
            with pytest.raises(ValueError, match="already holds a batch of"):
                ledger.archive_log_by_partition(spark, folder, 0, out)
        got = ledger.archive_log_by_partition(spark, folder, batch, out)
    assert got.count() == got.select("part", "seq").distinct().count() == log.select("part", "seq").distinct().count()
    with pytest.raises(ValueError, match="batch_id"):
        ledger.archive_log_by_partition(spark, odd, out=out)


def test_columns_are_checked_before_records_are_quarantined(spark, odd):
    def without(*names):
        folder = job_dir(spark, "fewer-columns")
        spark.read.parquet(table_path(odd, "txn_log")).drop(*names).write.parquet(table_path(folder, "txn_log"))
        return ledger.quarantine_invalid_transactions(spark, folder)
    for name in ("transaction_type", "customer_id", "transaction_time"):
        with pytest.raises(ValueError, match=name):
            without(name)
    log = spark.read.parquet(table_path(odd, "txn_log"))
    bad = log.filter("transaction_type is null or customer_id is null or transaction_time is null or "
                     "transaction_type not in ('OPENING', 'WITHDRAW', 'DEPOSIT')").select("part", "seq").distinct().count()
    assert without("amount", "is_fraud").count() == bad
