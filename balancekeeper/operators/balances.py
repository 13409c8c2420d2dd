"""Customer balances: the sum of signed amounts of counted records.

``OPENING`` and ``DEPOSIT`` add, ``WITHDRAW`` subtracts; an opening never
resets, balances may go negative, a zero balance keeps its row, and a customer
whose records are all fraud has no row at all (fraud is filtered before the
grouping, never summed as zero). Sums are exact in ``DECIMAL`` and returned as
the nearest double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancekeeper.operators.records import counted_records, one_per_position


def signed_records(log: DataFrame, extra=()) -> DataFrame:
    """Counted records once per log position, pruned to what a balance needs."""
    cols = ["part", "seq", "customer_id", "signed", *extra]
    return one_per_position(counted_records(log).select(*cols))


def sum_balances(signed: DataFrame, key="customer_id", value="signed") -> DataFrame:
    """Group by customer and sum; map-side partial sums absorb hot customers."""
    return (signed.groupBy(key)
            .agg(F.sum(value).cast("double").alias("amount")))


def balances(log: DataFrame) -> DataFrame:
    """``(customer_id, amount)`` for every customer with a counted record.

    Plan: filter and project at the scan, one exchange on (part, seq) to drop
    redeliveries, partial sums per task, one small exchange on the customer.
    """
    return sum_balances(signed_records(log))


def latest_by_key(df: DataFrame, keys, order, values) -> DataFrame:
    """One row per key: the values of the row greatest in ``order``.

    Partial aggregation keeps one candidate per key and task before the
    exchange, so a key with millions of updates costs one row per task.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    values = [values] if isinstance(values, str) else list(values)
    order_struct = F.struct(*[F.col(c) for c in order])
    packed = F.struct(order_struct.alias("o"), F.struct(*[F.col(v) for v in values]).alias("v"))
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.v.{v}").alias(v) for v in values])
