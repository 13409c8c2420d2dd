"""Statements for delivery and month-end balances restated by event time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balancekeeper.functions import is_valid_time, to_millis
from balancekeeper.functions.time import utc_date
from balancekeeper.operators.audits import repair_event_time
from balancekeeper.operators.records import counted_records, one_per_position, sort_tasks
from balancekeeper.operators.running import prefix_sum
from balancekeeper.plans.common import txn_log
from balancekeeper.runtime import job_dir

# What a statement line holds, as read back from the delivered files.
_LINE = "customer_id string, month string, line_no bigint, balance double"


def _month(time: str) -> Column:
    return F.trunc(utc_date(time), "month").cast("date")


def statement_lines(log: DataFrame) -> DataFrame:
    """One JSON ``line`` per counted record, statements whole and in order within a partition.

    A statement is a customer's UTC month of log time. Running balances come from the
    bucketed prefix sum; the range exchange that then brings a statement together also
    serves the numbering of its lines.
    """
    recs = counted_records(log).select("part", "seq", "customer_id", "log_time", "transaction_type", "amount", "signed")
    run = (prefix_sum(recs, "customer_id", "signed", "running", tasks=sort_tasks(log)).withColumn("month", _month("log_time"))
           .repartitionByRange("customer_id", "month"))
    order = Window.partitionBy("customer_id", "month").orderBy("log_time", "part", "seq")
    return run.withColumn("line_no", F.row_number().over(order).cast("long")).select(F.to_json(F.struct(
        "customer_id", F.date_format("month", "yyyy-MM").alias("month"), "line_no",
        to_millis("log_time").alias("log_time"), "transaction_type", "amount",
        F.col("running").cast("double").alias("balance"))).alias("line"))


def customer_statement_json(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write every customer's monthly statements as JSON lines; return the delivered lines.

    A statement lies in one file, its lines in order. The result is read from the files.
    """
    out = out or job_dir(spark, "statements")
    statement_lines(txn_log(spark, data_dir)).write.option("compression", "gzip").text(out)
    lines = spark.read.text(out).select(F.from_json("value", _LINE).alias("of"), F.col("value").alias("line"))
    return lines.select("of.customer_id", F.to_date(F.concat("of.month", F.lit("-01"))).alias("month"),
                        "of.line_no", "of.balance", "line")


def restated_month_ends(log: DataFrame, now: str = "2026-04-01 00:00:00") -> DataFrame:
    """Month-end balances that differ between booking time and event time.

    Only records without a valid time of their own need the repaired one, so the join with
    the repair moves those few and not the log. Movements are summed per customer and month
    before any history is put in order.
    """
    recs = one_per_position(counted_records(log).select("part", "seq", "customer_id", "log_time",
                                                        "transaction_time", "signed"))
    timed = recs.filter(is_valid_time()).withColumn("event_time", F.col("transaction_time"))
    repaired = repair_event_time(log, now, tasks=sort_tasks(log)).filter(~is_valid_time()).select("part", "seq", "event_time")
    every = timed.unionByName(recs.filter(~is_valid_time()).join(repaired, ["part", "seq"]))
    none = F.lit(0).cast("decimal(18,2)")
    signed = F.col("signed").cast("decimal(18,2)")
    moves = every.select("customer_id", F.inline(F.array(
        F.struct(_month("log_time").alias("since"), signed.alias("booked"), none.alias("restated")),
        F.struct(_month("event_time").alias("since"), none.alias("booked"), signed.alias("restated")))))
    monthly = moves.groupBy("customer_id", "since").agg(F.sum("booked").alias("booked"),
                                                        F.sum("restated").alias("restated"))
    history = Window.partitionBy("customer_id").orderBy("since")
    spans = monthly.select("customer_id", "since", F.lead("since").over(history).alias("until"),
                           F.sum("booked").over(history).alias("booked"),
                           F.sum("restated").over(history).alias("restated")).filter("booked != restated")
    # One row per calendar month of the log, however large the log is.
    months = counted_records(log).select(_month("log_time").alias("month")).distinct()
    reported = (F.col("month") >= F.col("since")) & (F.col("until").isNull() | (F.col("month") < F.col("until")))
    return spans.join(F.broadcast(months), reported).select(
        "customer_id", "month", F.col("booked").cast("double").alias("booked"),
        F.col("restated").cast("double").alias("restated"))


def month_end_restatement(spark: SparkSession, data_dir: str, now: str = "2026-04-01 00:00:00") -> DataFrame:
    """Customers' month-end balances that change when transactions count from their event time."""
    return restated_month_ends(txn_log(spark, data_dir), now)
