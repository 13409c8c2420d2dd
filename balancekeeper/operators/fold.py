"""Ordered folds: one value per customer, carried from record to record.

Some results depend on the order of the records and can't be put together from parts: sums in
floating-point arithmetic that must match a sequential run bit for bit, or balances under a
rule that may refuse a record. Each customer's records are brought to one task (one exchange
on the customer), sorted there by the fold order, and folded while streaming through Arrow
batches: memory stays bounded by the batch, whatever the size of a customer's history. The
value carried across batches is all that a fold keeps.

A fold is given by its start value and an ``advance`` function ``(value, run) -> values``, which
takes a run of one customer's records (an Arrow batch) and returns the value after each.
:func:`by_record` makes one from a rule for a single record.
"""

from __future__ import annotations

import decimal
from typing import Any, Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancekeeper.functions import signed_amount
from balancekeeper.operators.records import spread, well_formed_records

FOLD_ORDER = ["log_time", "part", "seq"]
Advance = Callable[[Any, pa.RecordBatch], Any]


def by_record(rule: Callable[..., Any], *columns: str) -> Advance:
    """Fold with ``rule(value, *columns of the record) -> value``; decimals keep all 38 digits."""
    def advance(value, run):
        values = []
        with decimal.localcontext(prec=38):
            for record in zip(*[run.column(c).to_pylist() for c in columns]):
                value = rule(value, *record)
                values.append(value)
        return values
    return advance


def add_doubles(column: str) -> Advance:
    """Plain double addition, strictly from left to right; ``column`` holds lists of doubles."""
    def advance(value, run):
        lists = run.column(column)
        ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        with np.errstate(all="ignore"):  # unlike a sum, accumulate never regroups
            return np.add.accumulate(np.append(value, pc.list_flatten(lists).to_numpy(zero_copy_only=False)))[ends]
    return advance


def _folder(key: str, advance: Advance, start, kind: pa.DataType, last_only: bool):
    """The ``mapInArrow`` function of a fold over sorted rows; ``_opening`` marks rows that set the value."""
    def fold(batches):
        current, value = None, start
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, opening = batch.column(key), batch.column("_opening")
            changes = np.flatnonzero(pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)) + 1
            closed, before, after, kept = [], [], [], []
            for first, end in zip([0, *changes], [*changes, batch.num_rows]):
                first, end = int(first), int(end)
                name = keys[first].as_py()
                if name != current:
                    if current is not None:
                        closed.append((current, value))
                    current, value = name, start
                if opening[first].is_valid:
                    value, first = opening[first].as_py(), first + 1
                if first == end:
                    continue
                values = advance(value, batch.slice(first, end - first))
                if not last_only:
                    before += [value, *values[:-1]]
                    after += values
                    kept.append(batch.slice(first, end - first))
                value = values[-1]
            if last_only and closed:
                yield _closing(closed)
            elif kept:
                rows = pa.Table.from_batches(kept).drop_columns("_opening").combine_chunks()
                rows = rows.append_column("before", pa.array(before, kind)).append_column("after", pa.array(after, kind))
                yield from rows.to_batches()
        if last_only and current is not None:
            yield _closing([(current, value)])

    def _closing(closed):
        names, values = zip(*closed)
        return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(values, kind)], names=[key, "after"])
    return fold


def fold_records(rows: DataFrame, key: str, advance: Advance, start, opening: DataFrame | None = None,
                 order=FOLD_ORDER, kind: str = "decimal", last_only: bool = False, tasks: int | None = None) -> DataFrame:
    """Fold each key's rows in ``order``; add the value ``before`` and ``after`` every row.

    ``key`` is a string column without nulls. ``kind`` is ``decimal`` (38 digits, two of them decimals)
    or ``double``. ``opening`` has columns named like the key and ``value``, for keys that start from
    another value than ``start``. With ``last_only`` the result has one row per key of either table:
    the key and the value ``after`` its last row.
    """
    sql_type, arrow_type = {"decimal": ("decimal(38,2)", pa.decimal128(38, 2)), "double": ("double", pa.float64())}[kind]
    marked = rows.withColumn("_opening", F.lit(None).cast(sql_type))
    if opening is not None:
        marked = marked.unionByName(opening.select(key, F.col("value").cast(sql_type).alias("_opening")),
                                    allowMissingColumns=True)
    ordered = spread(marked, key, tasks=tasks).sortWithinPartitions(key, F.col("_opening").isNull(), *order)
    fields = (f"`{key}` string, after {sql_type}" if last_only else
              rows.withColumns({"before": F.lit(None).cast(sql_type), "after": F.lit(None).cast(sql_type)}).schema)
    return ordered.mapInArrow(_folder(key, advance, start, arrow_type, last_only), fields)


def ordered_fold(log: DataFrame, order=FOLD_ORDER, tasks: int | None = None) -> DataFrame:
    """Final balance per customer by b = b + signed, from 0.0, in ``order``.

    Only well-formed, non-fraud records take part, once per log position;
    amounts are not checked, so NaN and huge values fold as doubles.

    Copies are dropped and records sorted hour by hour, in many tasks. A customer's last task only
    gets a list of amounts for each hour, a small part of what the records take.
    """
    recs = (well_formed_records(log).filter(~F.col("is_fraud"))
            .select("customer_id", *order, signed_amount().alias("signed"),
                    (F.date_trunc("hour", "log_time") if order[0] == "log_time" else F.col(order[0])).alias("_step")))
    once = spread(recs, "customer_id", "_step", tasks=tasks).dropDuplicates(["customer_id", "_step", "part", "seq"])
    steps = once.groupBy("customer_id", "_step").agg(
        F.transform(F.array_sort(F.collect_list(F.struct(*order, "signed"))), lambda r: r["signed"]).alias("signed"))
    return (fold_records(steps, "customer_id", add_doubles("signed"), 0.0, order=["_step"], kind="double", last_only=True,
                         tasks=tasks)
            .withColumnRenamed("after", "amount"))
