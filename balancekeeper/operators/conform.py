"""Conform rows to the transaction record, branch and tap them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from balancekeeper.functions import invalid_reason
from balancekeeper.operators.records import one_per_position

REQUIRED = ("transaction_type", "customer_id", "transaction_time")
# Defaults of the record fields that may be absent.
DEFAULTS = {"amount": (0.0, "double"), "is_fraud": (False, "boolean")}


def fill_defaults(df: DataFrame) -> DataFrame:
    """Check required columns before any job starts; add defaulted ones that are absent.

    A missing type, customer or time column raises at once. A missing
    ``amount`` becomes 0.0 and a missing ``is_fraud`` false; nulls in present
    columns stay nulls and make the row invalid.
    """
    missing = [c for c in REQUIRED if c not in df.columns]
    if missing:
        raise ValueError(f"transaction rows lack required columns: {missing}")
    for name, (default, dtype) in DEFAULTS.items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(default).cast(dtype))
    return df


def with_reason(df: DataFrame) -> DataFrame:
    """One row per log position with ``reason``, null for a valid record.

    It is ``null_field`` if a payload field is null, else ``bad_type`` if the type is
    not exactly an enum symbol. Empty customers, odd amounts and times before 1970 are valid.
    """
    return one_per_position(fill_defaults(df)).withColumn("reason", invalid_reason())


def conform(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid records, quarantined records with a reason)."""
    tagged = with_reason(df)
    valid = tagged.filter(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.filter(F.col("reason").isNotNull())
    return valid, quarantine


def branch(df: DataFrame, *predicates: Column) -> DataFrame:
    """Label each row with the index of the first predicate it matches.

    Rows matching none are dropped, like a stream branch. Callers write each
    label as its own output with ``partitionBy("branch")`` or one filter each.
    """
    label = None
    for i, p in enumerate(predicates):
        cond = F.coalesce(p, F.lit(False))
        label = F.when(cond, F.lit(i)) if label is None else label.when(cond, F.lit(i))
    return df.withColumn("branch", label).filter(F.col("branch").isNotNull())


def tap(df: DataFrame, name: str = "clean_rows") -> tuple[DataFrame, Observation]:
    """Pass rows through unchanged while observing their count and signed sum.

    The metrics are gathered by the job that consumes the rows, with no extra
    pass over the data; read them from the returned ``Observation`` afterwards.
    """
    obs = Observation(name)
    metrics = [F.count(F.lit(1)).alias("rows")]
    if "signed" in df.columns:
        metrics.append(F.sum("signed").alias("signed_sum"))
    return df.observe(obs, *metrics), obs
