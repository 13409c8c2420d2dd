"""Exports and tables written by jobs read back exactly."""

import datetime as dt
import json
import math

import pyarrow.parquet as pq

from balancekeeper.plans import ledger


def test_audit_lines_parse_back_to_the_records(spark, odd):
    got = {(r.part, r.seq): json.loads(r.line) for r in ledger.audit_json_export(spark, odd).collect()}
    src = pq.read_table(f"{odd}/txn_log.parquet").to_pylist()
    expect = {}
    for r in src:
        if (r["transaction_type"] in ("OPENING", "WITHDRAW", "DEPOSIT") and r["is_fraud"] is False
                and None not in (r["customer_id"], r["amount"], r["transaction_time"])):
            expect[(r["part"], r["seq"])] = r
    assert set(got) == set(expect)
    for pos, line in got.items():
        r = expect[pos]
        assert set(line) == {"transaction_type", "customer_id", "amount", "is_fraud", "transaction_time"}
        assert line["transaction_type"] == r["transaction_type"] and line["customer_id"] == r["customer_id"]
        a = line["amount"]
        if isinstance(a, str):
            assert a in ("NaN", "Infinity", "-Infinity") and not math.isfinite(r["amount"])
        else:
            assert a == r["amount"]
        assert line["is_fraud"] is False
        epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        assert line["transaction_time"] == (r["transaction_time"] - epoch) // dt.timedelta(milliseconds=1)


def test_backfill_reports_rejected_rows(spark, odd):
    out = ledger.backfill_balances(spark, odd)
    assert out.columns == ["customer_id", "amount"]
    folder = spark.conf.get("spark.checkpoint.dir")
    import glob
    metrics = [json.loads(open(p).read()) for p in glob.glob(f"{folder}/balances-*/metrics/*/part-*")
               if open(p).read().strip()]
    assert metrics and all(m["rejected"] > 0 and m["rows"] > m["rejected"] for m in metrics)
