"""Order-dependent streaming jobs that carry one small value per key between micro-batches.

Each micro-batch is worked off by the batch operators, which split a customer's records by
hour and a log partition's by seq range, so no task holds a whole customer or log partition,
however large the backlog is. What must cross micro-batches (a customer's balance, a log
partition's last valid time) is written with the batch and read by the next ones, so a stream
that arrives in the job's order gives exactly the batch result.

A job writes its rows to ``target/rows/batch_id=<n>`` and the carried values to
``target/carried/batch_id=<n>``, both once per batch: a micro-batch that runs again after a
failure skips what it had written.
"""

from __future__ import annotations

import decimal
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from balancekeeper.functions import is_counted, is_valid_time, signed_money
from balancekeeper.operators.audits import SEQ_RANGE, repair_event_time
from balancekeeper.operators.balances import latest_by_key
from balancekeeper.operators.fold import FOLD_ORDER, Advance, by_record, fold_records
from balancekeeper.operators.running import prefix_sum
from balancekeeper.runtime import stream_settings
from balancekeeper.sources.files import exists, write_once
from balancekeeper.streaming.balances import computed, once_per_position

RUNNING_SCHEMA = ("part int, seq long, customer_id string, log_time timestamp, "
                  "signed_amount double, balance double")
ALERT_SCHEMA = "part int, seq long, customer_id string, balance double"
LIMIT_SCHEMA = "part int, seq long, customer_id string, accepted boolean, balance double"
REPAIR_SCHEMA = "part int, seq long, transaction_time timestamp, event_time timestamp"
BALANCES_CARRIED = "customer_id string, signed decimal(38,2)"

# A batch writes the carried values of its own keys; every so many batches one writes those of
# all keys, so that the next need not read further back.
FULL_EVERY = 32


def _carried_before(spark: SparkSession, folder: str, batch_id: int, key: str, value: str, schema: str) -> DataFrame:
    """The latest carried value of every key before a micro-batch."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    full = (batch_id - 1) // FULL_EVERY * FULL_EVERY
    written = (spark.read.schema(f"{schema}, batch_id long").option("basePath", folder)
               .parquet(*[f"{folder}/batch_id={n}" for n in range(full, batch_id)]))
    return latest_by_key(written, key, ["batch_id"], [value])


def _start(stream: DataFrame, target: str, checkpoint: str, schema: str,
           work: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]], state_partitions: int | None,
           prepare: Callable[[DataFrame, DataFrame], DataFrame] = lambda batch, carried: batch) -> StreamingQuery:
    """Work off the stream with ``work``: (batch, carried) -> (rows, carried values of the batch's keys).

    Both results read the batch. With ``prepare``, ``work`` gets the table that it makes of (batch, carried)
    in place of the batch. Only this table is kept meanwhile, so what both results share belongs there;
    it has to read the whole batch, and once.
    """
    key, value = (field.split()[0] for field in schema.split(", "))

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, f"{target}/carried"
        carried = _carried_before(spark, folder, batch_id, key, value, schema)
        with computed(prepare(batch, carried)) as prepared:
            rows, changed = work(prepared, carried)
            if batch_id % FULL_EVERY == 0:
                changed = latest_by_key(changed.withColumn("_new", F.lit(1)).unionByName(
                    carried.withColumn("_new", F.lit(0))), key, ["_new"], [value])
            write_once(spark, rows.write, f"{target}/rows/batch_id={int(batch_id)}", source=checkpoint)
            write_once(spark, changed.write, f"{folder}/batch_id={int(batch_id)}", source=checkpoint)

    writer = (stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(publish).trigger(availableNow=True))
    with stream_settings(stream.sparkSession, state_partitions):
        return writer.start()


def read_rows(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """All rows that a job has written to ``target``."""
    empty = spark.createDataFrame([], schema)
    if not exists(spark, f"{target}/rows"):
        return empty
    return spark.read.schema(schema).parquet(f"{target}/rows").select(*empty.columns)


def _amounts(stream: DataFrame, dedup_within: str | None) -> DataFrame:
    rows = (stream.filter(is_counted())
            .select("part", "seq", "customer_id", "log_time", signed_money().alias("signed")))
    return once_per_position(rows, dedup_within)


def start_running_balances(stream: DataFrame, target: str, checkpoint: str, dedup_within: str | None = None,
                           state_partitions: int | None = None) -> StreamingQuery:
    """Write the balance after every counted record; sums are exact decimals."""
    def work(batch: DataFrame, carried: DataFrame) -> tuple[DataFrame, DataFrame]:
        run = prefix_sum(batch, "customer_id", "signed", "running", dedup=None, opening=carried)
        totals = batch.groupBy("customer_id").agg(F.sum("signed").alias("_total"))
        closing = totals.join(carried, "customer_id", "left").select(
            "customer_id", (F.col("_total") + F.coalesce("signed", F.lit(0).cast("decimal(38,2)")))
            .cast("decimal(38,2)").alias("signed"))
        return run.select("part", "seq", "customer_id", "log_time", F.col("signed").cast("double").alias("signed_amount"),
                          F.col("running").cast("double").alias("balance")), closing

    return _start(_amounts(stream, dedup_within), target, checkpoint, BALANCES_CARRIED, work, state_partitions)


def start_overdraft_alerts(stream: DataFrame, target: str, checkpoint: str, dedup_within: str | None = None,
                           state_partitions: int | None = None) -> StreamingQuery:
    """Write one alert per counted record that takes a balance from >= 0 to < 0."""
    def alerts_and_last(batch: DataFrame, carried: DataFrame) -> DataFrame:
        """The alerts, and the records of each customer's last hour, which know the balance to carry over."""
        run = prefix_sum(batch, "customer_id", "signed", "running", dedup=None, opening=carried, closing="closing")
        alert = (F.col("running") - F.col("signed") >= 0) & (F.col("running") < 0)
        return run.select("part", "seq", "customer_id", F.col("running").cast("double").alias("balance"), "closing",
                          alert.alias("alert")).filter(F.col("alert") | F.col("closing").isNotNull())

    def work(found: DataFrame, carried: DataFrame) -> tuple[DataFrame, DataFrame]:
        closing = (found.filter(F.col("closing").isNotNull()).groupBy("customer_id")
                   .agg(F.max("closing").cast("decimal(38,2)").alias("signed")))
        return found.filter("alert").select("part", "seq", "customer_id", "balance"), closing

    return _start(_amounts(stream, dedup_within), target, checkpoint, BALANCES_CARRIED, work, state_partitions,
                  alerts_and_last)


def start_event_time_repair(stream: DataFrame, target: str, checkpoint: str, now: str = "2026-04-01 00:00:00",
                            seq_range: int = SEQ_RANGE, state_partitions: int | None = None) -> StreamingQuery:
    """Write every record's event time, carrying each log partition's last valid time."""
    def work(batch: DataFrame, carried: DataFrame) -> tuple[DataFrame, DataFrame]:
        last = (batch.filter(is_valid_time()).groupBy("part")
                .agg(F.max_by("transaction_time", "seq").alias("last_valid")))
        return repair_event_time(batch, now, seq_range, carried), last

    rows = once_per_position(stream.select("part", "seq", "transaction_time"))
    return _start(rows, target, checkpoint, "part int, last_valid timestamp", work, state_partitions)


def start_fold(stream: DataFrame, target: str, checkpoint: str, advance: Advance, start,
               result: Callable[[DataFrame], DataFrame], dedup_within: str | None = None,
               state_partitions: int | None = None) -> StreamingQuery:
    """Fold each customer's counted records with the caller's start value and ``advance`` function.

    ``advance`` (see :mod:`balancekeeper.operators.fold`) gets the exact ``signed`` amount and the
    ``transaction_type`` of the records, and ``result`` turns the records with the values ``before`` and
    ``after`` each into the rows to write. Values are exact decimals.
    """
    rows = stream.filter(is_counted()).select("customer_id", *FOLD_ORDER, "transaction_type", signed_money().alias("signed"))

    def fold(batch: DataFrame, carried: DataFrame) -> DataFrame:
        return fold_records(batch, "customer_id", advance, start, opening=carried)

    def work(folded: DataFrame, carried: DataFrame) -> tuple[DataFrame, DataFrame]:
        closing = latest_by_key(folded, "customer_id", FOLD_ORDER, ["after"]).withColumnRenamed("after", "value")
        return result(folded), closing

    return _start(once_per_position(rows, dedup_within), target, checkpoint,
                  "customer_id string, value decimal(38,2)", work, state_partitions, fold)


def start_overdraft_limit(stream: DataFrame, target: str, checkpoint: str, lowest: float = 0.0,
                          dedup_within: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Write every counted record with the balance that follows if withdrawals may not go below ``lowest``.

    A withdrawal that would is refused and changes nothing. Deposits always count, also negative ones.
    """
    limit = decimal.Decimal(repr(float(lowest)))

    def rule(balance, kind, signed):
        after = balance + signed
        return balance if kind == "WITHDRAW" and signed < 0 and after < limit else after

    # A refused withdrawal is the only record with an amount that leaves the balance as it was.
    accepted = (F.col("signed") == 0) | (F.col("before") != F.col("after"))
    return start_fold(stream, target, checkpoint, by_record(rule, "transaction_type", "signed"), decimal.Decimal(0),
                      lambda folded: folded.select("part", "seq", "customer_id", accepted.alias("accepted"),
                                                   F.col("after").cast("double").alias("balance")),
                      dedup_within, state_partitions)
