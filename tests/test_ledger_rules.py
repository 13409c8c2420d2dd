"""Balance rules on small rows built here, odd rows included."""

import datetime as dt

import pytest

from balancekeeper.functions import is_money, refused_amount_reason
from balancekeeper.operators import audits
from balancekeeper.operators.balances import balances
from balancekeeper.operators.conform import conform, fill_defaults
from balancekeeper.operators.fold import ordered_fold
from balancekeeper.schema import LOG_RECORD

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
# Spark returns session-time (UTC) timestamps without a zone.
NAIVE_T0 = dt.datetime(2026, 1, 1)


def log_rows(spark, rows):
    """rows: (customer, type, amount, fraud) in log order; positions and times follow."""
    full = []
    for i, (c, t, a, f) in enumerate(rows):
        ts = T0 + dt.timedelta(seconds=i)
        full.append((i % 3, i, ts, t, c, a, f, ts))
    return spark.createDataFrame(full, LOG_RECORD)


EDGE = [
    ("opened_twice", "OPENING", 100.0, False), ("opened_twice", "WITHDRAW", 30.0, False),
    ("opened_twice", "OPENING", 100.0, False),
    ("never_opened", "DEPOSIT", 5.0, False),
    ("overdrawn", "OPENING", 10.0, False), ("overdrawn", "WITHDRAW", 25.0, False),
    ("negative_amount", "WITHDRAW", -4.0, False),
    ("fraud_only", "WITHDRAW", 99.0, True), ("fraud_only", "DEPOSIT", 7.0, True),
    ("fraud_opening", "OPENING", 100.0, True), ("fraud_opening", "DEPOSIT", 1.0, False),
    ("emptied", "OPENING", 10.0, False), ("emptied", "WITHDRAW", 10.0, False),
    ("", "DEPOSIT", 0.1, False), ("", "DEPOSIT", 0.2, False),
    ("blank ", "DEPOSIT", 1.0, False), ("blank", "DEPOSIT", 2.0, False),
    ("sub_cent", "DEPOSIT", 0.005, False), ("nan", "DEPOSIT", float("nan"), False),
    ("huge", "DEPOSIT", 1e17, False), ("bad_type", "deposit", 5.0, False),
    ("null_fraud", "DEPOSIT", 5.0, None),
]


def test_balance_edge_cases(spark):
    got = {r.customer_id: r.amount for r in balances(log_rows(spark, EDGE)).collect()}
    assert got == {"opened_twice": 170.0, "never_opened": 5.0, "overdrawn": -15.0,
                   "negative_amount": 4.0, "fraud_opening": 1.0, "emptied": 0.0,
                   "": 0.3, "blank ": 1.0, "blank": 2.0}


def test_identical_rows_at_two_positions_both_count(spark):
    ts = T0
    rows = [(0, 1, ts, "WITHDRAW", "twin", 2.5, False, ts), (0, 2, ts, "WITHDRAW", "twin", 2.5, False, ts),
            (0, 2, ts, "WITHDRAW", "twin", 2.5, False, ts)]  # position (0, 2) delivered twice
    got = balances(spark.createDataFrame(rows, LOG_RECORD)).collect()
    assert [(r.customer_id, r.amount) for r in got] == [("twin", -5.0)]


def test_empty_log_gives_no_rows(spark):
    assert balances(spark.createDataFrame([], LOG_RECORD)).count() == 0


def test_money_check(spark):
    vals = [0.005, 0.29, 34.795, float("nan"), float("inf"), 1e17, 9999999999999998.0, -4.0, 1e-5, 0.1]
    df = spark.createDataFrame([(v,) for v in vals], "amount double")
    got = [(r.m, r.reason) for r in df.select(is_money().alias("m"),
                                               refused_amount_reason().alias("reason")).collect()]
    assert got == [(False, "sub_cent"), (True, None), (False, "sub_cent"), (False, "not_finite"),
                   (False, "not_finite"), (False, "too_large"), (True, None), (True, None),
                   (False, "sub_cent"), (True, None)]


def test_ordered_fold_is_sequential_double_arithmetic(spark):
    rows = [("x", "DEPOSIT", 1e16, False), ("x", "DEPOSIT", 1.0, False), ("x", "WITHDRAW", 1e16, False),
            ("y", "DEPOSIT", 1e16, False), ("y", "WITHDRAW", 1e16, False), ("y", "DEPOSIT", 1.0, False),
            ("z", "DEPOSIT", 0.1, False), ("z", "DEPOSIT", 0.2, False)]
    got = {r.customer_id: r.amount for r in ordered_fold(log_rows(spark, rows)).collect()}
    assert got == {"x": 0.0, "y": 1.0, "z": 0.30000000000000004}


def test_conform_defaults_and_reasons(spark):
    df = spark.createDataFrame([(0, 1, "TRANSFER", "c", T0), (0, 2, None, "c", T0), (0, 3, "OPENING", "", T0)],
                               "part int, seq long, transaction_type string, customer_id string, "
                               "transaction_time timestamp")
    filled = fill_defaults(df)
    assert filled.select("amount", "is_fraud").distinct().collect()[0] == (0.0, False)
    valid, quarantine = conform(df)
    assert sorted((r.seq, r.reason) for r in quarantine.collect()) == [(1, "bad_type"), (2, "null_field")]
    assert [r.seq for r in valid.collect()] == [3]
    with pytest.raises(ValueError):
        fill_defaults(df.drop("customer_id"))


def test_repair_event_time_uses_last_valid_time_not_highest(spark):
    def ts(ms):
        return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=ms)
    rows = [(0, 0, ts(5000)), (0, 1, ts(3000)), (0, 2, ts(-1)), (1, 0, ts(-1)), (1, 1, ts(0)), (1, 2, ts(-7)),
            (1, 3, None)]
    df = spark.createDataFrame(rows, "part int, seq long, transaction_time timestamp")
    got = {(r.part, r.seq): r.event_time.replace(tzinfo=dt.timezone.utc) for r in
           audits.repair_event_time(df, now="1970-01-01 00:00:09.999", seq_range=2).collect()}
    assert got == {(0, 0): ts(5000), (0, 1): ts(3000), (0, 2): ts(3000), (1, 0): ts(9999),
                   (1, 1): ts(0), (1, 2): ts(0), (1, 3): ts(0)}
