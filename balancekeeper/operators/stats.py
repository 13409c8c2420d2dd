"""Approximate statistics with bounded error, computed with mergeable sketches.

``percentile_approx`` (a quantile summary) and ``approx_count_distinct``
(HyperLogLog++) merge partial results from every task, so their memory does not
grow with the data and hot keys cost nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancekeeper.functions import is_valid_time, to_millis
from balancekeeper.functions.time import utc_date
from balancekeeper.operators.balances import balances
from balancekeeper.operators.records import one_per_position, well_formed_records

QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def event_time_lag_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Daily p50, p90 and p99 of log_time - transaction_time in milliseconds.

    Rank error is at most 1/accuracy of the day's count.
    """
    recs = one_per_position(log.filter(is_valid_time()).select("part", "seq", "log_time", "transaction_time"))
    lag = (to_millis("log_time") - to_millis("transaction_time")).alias("lag")
    per_day = (recs.select(utc_date("log_time").alias("day"), lag)
               .groupBy("day").agg(F.count(F.lit(1)).alias("n"),
                                   F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy).alias("p")))
    return per_day.select("day", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"),
                          F.col("p")[2].alias("p99"))


def approx_distinct_customers_daily(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers with well-formed records per UTC log day."""
    recs = well_formed_records(log)
    return (recs.groupBy(utc_date("log_time").alias("day"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers")))


def heavy_hitter_customers(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all well-formed records.

    Counts are exact: partial counts per task, one exchange of at most
    customers x tasks rows, and the total as a scalar subquery.
    """
    recs = one_per_position(well_formed_records(log).select("part", "seq", "customer_id"))
    counts = recs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("records"))
    total = counts.agg(F.sum("records")).scalar()
    return (counts.filter(F.col("records") >= F.lit(share) * total)
            .select("customer_id", F.col("records").cast("double").alias("records")))


def balance_quantiles(log: DataFrame, quantiles=QUANTILES, accuracy: int = 100000) -> DataFrame:
    """Approximate quantiles of customer balances (rank error <= 1/accuracy)."""
    b = balances(log)
    qs = [float(q) for q in quantiles]
    row = b.agg(F.percentile_approx("amount", qs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))
    return row.select(F.inline(pairs)).select(F.col("q").cast("double"), F.col("value").cast("double"))
