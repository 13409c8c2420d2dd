"""Render transactions as one JSON object per line."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from balancekeeper.functions.time import to_millis


def audit_line() -> Column:
    """JSON text with the five payload fields; the time as integer epoch milliseconds.

    ``to_json`` writes NaN and infinities as the strings "NaN", "Infinity" and
    "-Infinity", and escapes any Unicode as JSON requires.
    """
    return F.to_json(F.struct(
        F.col("transaction_type"),
        F.col("customer_id"),
        F.col("amount"),
        F.col("is_fraud"),
        to_millis("transaction_time").alias("transaction_time"),
    ))
