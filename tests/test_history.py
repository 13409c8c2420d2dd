"""Features at the edges of their time limits, and bitmaps of log positions."""

import datetime as dt
import decimal
import random

from balancekeeper.operators.history import transaction_history
from balancekeeper.schema import LOG_RECORD


def test_limits_include_their_edge_and_equal_times_are_no_history(spark):
    start = dt.datetime(2026, 1, 5, 10, 30, tzinfo=dt.timezone.utc)
    hour, tick = dt.timedelta(hours=1), dt.timedelta(microseconds=1)
    times = [start, start, start + hour, start + hour + tick, start + 24 * hour, start + 24 * hour + tick]
    rows = [(0, i, t, "WITHDRAW", "c", 2.0 ** i, i == 1, start) for i, t in enumerate(times)]
    log = spark.createDataFrame(rows + rows[:2], LOG_RECORD)  # two records delivered twice
    got = [tuple(r)[2:7] for r in transaction_history(log).orderBy("seq").collect()]
    assert got == [(0, 0.0, 0, None, 0.0), (0, 0.0, 0, None, 0.0), (2, 3.0, 1, 3_600_000, -1.0), (1, 7.0, 1, 0, -5.0),
                   (0, 15.0, 1, 82_799_999, -13.0), (1, 28.0, 1, 0, -29.0)]
    assert transaction_history(log.limit(0)).count() == 0


def test_history_equals_a_search_through_all_earlier_records(spark):
    """Limits that start within any hour of the days before, times before 1970, repeated and invalid records."""
    rng, start = random.Random(5), dt.datetime(1969, 12, 31, 7, tzinfo=dt.timezone.utc)
    rows = []
    for seq in range(900):
        at = start + dt.timedelta(hours=rng.randrange(60), seconds=rng.choice([0, 1800, 3599]), microseconds=rng.choice([0, 0, 1]))
        rows.append((seq % 3, seq, at, rng.choice(["OPENING", "DEPOSIT", "WITHDRAW", "WITHDRAW", "withdraw", None]),
                     rng.choice(["a", "a", "a", "b", "B", "", None]),
                     rng.choice([0.0, -2.5, 0.1, 70.25, 1e15, float("nan"), None]),
                     rng.choice([True, False, False, None]), rng.choice([start, start, None])))
    log = spark.createDataFrame(rows + rows[::4], LOG_RECORD)
    valid = [r for r in rows if None not in r and r[3] != "withdraw" and r[5] == r[5]]
    hour, expected = dt.timedelta(hours=1), set()
    for part, seq, at, _, customer, _, fraud, _ in valid:
        past = [r for r in valid if r[4] == customer and r[2] < at]
        money = [(r, decimal.Decimal(str(r[5])) * (-1 if r[3] == "WITHDRAW" else 1)) for r in past]
        expected.add((part, seq, sum(r[2] >= at - hour for r in past),
                      float(sum(-m for r, m in money if r[3] == "WITHDRAW" and r[2] >= at - 24 * hour)), sum(r[6] for r in past),
                      (at - max(r[2] for r in past)) // dt.timedelta(milliseconds=1) if past else None,
                      float(sum(m for r, m in money if not r[6])), fraud))
    got = [tuple(r) for r in transaction_history(log).collect()]
    assert len(got) == len(valid) > 150 and set(got) == expected
