"""Fraud summaries: the flag arrives with the record; these report on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancekeeper.functions import money, refused_amount_reason
from balancekeeper.functions.time import utc_date
from balancekeeper.operators.records import one_per_position, valid_records, well_formed_records

def _zero():
    return F.lit(0).cast("decimal(38,2)")


def _valid_once(log: DataFrame, *cols) -> DataFrame:
    return one_per_position(valid_records(log).select("part", "seq", *cols))


def fraud_share_by_customer(log: DataFrame) -> DataFrame:
    """Per customer: valid records, fraud records and the fraud amount (unsigned)."""
    recs = _valid_once(log, "customer_id", "is_fraud", "amount")
    return recs.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_valid"),
        F.count(F.when(F.col("is_fraud"), 1)).alias("n_fraud"),
        F.coalesce(F.sum(F.when(F.col("is_fraud"), money())), _zero()).cast("double").alias("fraud_amount"))


def fraud_only_customers(log: DataFrame) -> DataFrame:
    """Customers whose valid records are all flagged fraud (they have no balance)."""
    share = fraud_share_by_customer(log)
    return (share.filter(F.col("n_valid") == F.col("n_fraud"))
            .select("customer_id", "n_fraud", "fraud_amount"))


def fraud_summary_daily(log: DataFrame) -> DataFrame:
    """Per UTC log day and type: valid and fraud counts, fraud amount and share."""
    recs = _valid_once(log, "transaction_type", "is_fraud", "amount", "log_time")
    agg = (recs.withColumn("day", utc_date("log_time"))
           .groupBy("day", "transaction_type").agg(
               F.count(F.lit(1)).alias("n_valid"),
               F.count(F.when(F.col("is_fraud"), 1)).alias("n_fraud"),
               F.coalesce(F.sum(F.when(F.col("is_fraud"), money())), _zero()).cast("double").alias("fraud_amount")))
    return agg.withColumn("fraud_share", F.col("n_fraud") / F.col("n_valid"))


def refused_amounts(log: DataFrame) -> DataFrame:
    """Well-formed records whose amount the money type refuses, with the reason."""
    recs = well_formed_records(log).withColumn("reason", refused_amount_reason())
    return one_per_position(recs.filter(F.col("reason").isNotNull())
                            .select("part", "seq", "customer_id", "amount", "reason"))
