"""Properties that must hold for any input: order, partitioning, fraud rows, round trips."""

import datetime as dt
import math
import struct

import numpy as np
import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from balancekeeper.functions.record_codec import  parse_record_schema
from balancekeeper.operators.balances import balances, latest_by_key
from balancekeeper.schema import LOG_RECORD

TXN = parse_record_schema(
    '{"type":"record","name":"T","fields":['
    '{"name":"transaction_type","type":{"type":"enum","name":"K","symbols":["OPENING","WITHDRAW","DEPOSIT"]}},'
    '{"name":"customer_id","type":"string"},{"name":"amount","type":"double","default":0},'
    '{"name":"is_fraud","type":"boolean","default":false},'
    '{"name":"transaction_time","type":{"type":"long","logicalType":"timestamp-millis"}}]}')

records = st.fixed_dictionaries({
    "transaction_type": st.sampled_from(["OPENING", "WITHDRAW", "DEPOSIT"]),
    "customer_id": st.text(max_size=40),
    "amount": st.floats(allow_nan=True, allow_infinity=True),
    "is_fraud": st.booleans(),
    "transaction_time": st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1),
})


def _same(a, b):
    if isinstance(a, float):
        return struct.pack("<d", a) == struct.pack("<d", b)
    return a == b


cents = st.integers(min_value=-10 ** 6, max_value=10 ** 6)
rows = st.lists(st.tuples(st.sampled_from(["a", "b", "a ", "", "é"]),
                          st.sampled_from(["OPENING", "WITHDRAW", "DEPOSIT"]), cents, st.booleans()),
                min_size=1, max_size=25)
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _log(spark, items, start=0):
    return spark.createDataFrame(
        [(i % 5, start + i, T0 + dt.timedelta(minutes=7 * (start + i)), t, c, k / 100, f,
          T0 + dt.timedelta(minutes=7 * (start + i))) for i, (c, t, k, f) in enumerate(items)], LOG_RECORD)


def _as_dict(df):
    return {r.customer_id: r.amount for r in df.collect()}


@given(rows, st.lists(st.integers(min_value=1, max_value=24), min_size=1, max_size=4))
@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
def test_changelog_of_any_batch_split_compacts_to_the_balances(spark, items, cuts):
    """Balances after each batch, kept latest per customer, equal the balances of all rows."""
    bounds = sorted({min(c, len(items)) for c in cuts} | {len(items)})
    changelog = None
    start = 0
    for batch_id, end in enumerate(bounds):
        upto = _log(spark, items[:end])
        touched = {c for c, _, _, f in items[start:end] if not f}
        part = balances(upto).filter(F.col("customer_id").isin(list(touched)) if touched else F.lit(False))
        part = part.withColumn("batch_id", F.lit(batch_id))
        changelog = part if changelog is None else changelog.unionByName(part)
        start = end
    compact = latest_by_key(changelog, "customer_id", ["batch_id"], ["amount"])
    expected = _as_dict(balances(_log(spark, items)))
    got = _as_dict(compact)
    assert {k: v for k, v in got.items() if k in expected} == expected
    assert all(math.isfinite(v) for v in got.values())


@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 20),
                          st.sampled_from([0.0, -0.0, float("nan"), 1.5, -2.25, 1e17]),
                          st.sampled_from(["a", "a ", None]), st.integers(1, 3)),
                min_size=1, max_size=20))
@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
def test_one_row_per_position_whatever_the_redeliveries(spark, rows):
    from balancekeeper.operators.records import one_per_position
    first = {}
    for part, seq, amount, cust, _ in rows:
        first.setdefault((part, seq), (amount, cust))
    # Each position's row is delivered `copies` times, always with the same payload.
    data = [(p, s, first[(p, s)][0], first[(p, s)][1]) for p, s, _, _, copies in rows for _ in range(copies)]
    df = spark.createDataFrame(data, "part int, seq long, amount double, customer_id string")
    got = {(r.part, r.seq): (r.amount, r.customer_id) for r in one_per_position(df).collect()}
    assert one_per_position(df).count() == len(first) == len(got)
    for pos, (amount, cust) in first.items():
        assert _same(got[pos][0], amount) and got[pos][1] == cust
