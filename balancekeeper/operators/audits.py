"""Audits of the log itself: positions, redeliveries, repeats, lateness, order.

Log partitions are few (five in the ledger), so anything ordered by ``seq``
within a partition is cut into seq ranges: each range is handled by its own
task, and what must cross range boundaries (the last valid time, the running
maximum, the next present offset) is carried through a small table with one
row per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancekeeper.functions import is_valid_time, to_millis
from balancekeeper.functions.time import utc_date, utc_instant
from balancekeeper.operators.records import one_per_position, spread

# Offsets per range of a log partition; each range is one window partition.
SEQ_RANGE = 1 << 16


def _ranged(df: DataFrame, seq_range: int, tasks: int | None = None) -> DataFrame:
    return spread(df.withColumn("_range", F.floor(F.col("seq") / F.lit(seq_range))), "part", "_range", tasks=tasks)


def redelivered_records(log: DataFrame) -> DataFrame:
    """Log positions that occur in more than one row, with the number of copies."""
    return (log.groupBy("part", "seq").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def repeated_payloads(log: DataFrame) -> DataFrame:
    """Payloads carried by two or more distinct positions.

    Grouping treats null as equal to null and NaN as equal to NaN, which is the
    payload equality wanted here.
    """
    payload = ["customer_id", "transaction_type", "amount", "is_fraud", "transaction_time"]
    recs = one_per_position(log.select("part", "seq", *payload))
    return (recs.groupBy(*payload).agg(F.count(F.lit(1)).alias("n_records"))
            .filter(F.col("n_records") >= 2))


def late_arrivals(log: DataFrame, max_lag: str = "24 hours") -> DataFrame:
    """Per log day: records, late records (time far before log time) and the worst lag."""
    recs = one_per_position(log.select("part", "seq", "log_time", "transaction_time"))
    lag = to_millis("log_time") - to_millis("transaction_time")
    late = is_valid_time() & (F.col("transaction_time") < F.col("log_time") - F.expr(f"INTERVAL {max_lag}"))
    return (recs.withColumn("day", utc_date("log_time"))
            .groupBy("day").agg(
                F.count(F.lit(1)).alias("n_records"),
                F.count(F.when(late, 1)).alias("n_late"),
                F.max(F.when(late, lag)).alias("max_lag_ms")))


def offset_gaps(log: DataFrame, seq_range: int = SEQ_RANGE) -> DataFrame:
    """Maximal runs of missing offsets between a partition's least and greatest offset."""
    seqs = _ranged(log.select("part", "seq"), seq_range).dropDuplicates(["part", "_range", "seq"])
    nxt = Window.partitionBy("part", "_range").orderBy("seq")
    inner = (seqs.withColumn("_next", F.lead("seq").over(nxt))
             .filter(F.col("_next") > F.col("seq") + 1)
             .select("part", (F.col("seq") + 1).alias("first_missing"),
                     (F.col("_next") - 1).alias("last_missing")))
    bounds = seqs.groupBy("part", "_range").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"))
    by_range = Window.partitionBy("part").orderBy("_range")
    across = (bounds.withColumn("_next_lo", F.lead("lo").over(by_range))
              .filter(F.col("_next_lo") > F.col("hi") + 1)
              .select("part", (F.col("hi") + 1).alias("first_missing"),
                      (F.col("_next_lo") - 1).alias("last_missing")))
    gaps = inner.unionByName(across)
    return gaps.withColumn("n_missing", F.col("last_missing") - F.col("first_missing") + 1)


def _carry_before(summary: DataFrame, value: str, how: str) -> DataFrame:
    """For each (part, range): the value carried in from all earlier ranges."""
    earlier = Window.partitionBy("part").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    if how == "last":
        carried = F.last(value, ignorenulls=True).over(earlier)
    else:
        carried = F.max(value).over(earlier)
    return summary.select("part", "_range", carried.alias("_carry"))


def out_of_order_rows(log: DataFrame, seq_range: int = SEQ_RANGE, tasks: int | None = None) -> DataFrame:
    """Per partition: records and those with a valid time earlier than the greatest
    valid time of a record with a smaller seq."""
    recs = (_ranged(log.select("part", "seq", "transaction_time"), seq_range, tasks)
            .dropDuplicates(["part", "_range", "seq"])
            .withColumn("_t", F.when(is_valid_time(), F.col("transaction_time"))))
    before = Window.partitionBy("part", "_range").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    within = recs.withColumn("_prior", F.max("_t").over(before))
    summary = recs.groupBy("part", "_range").agg(F.max("_t").alias("_range_max"))
    carry = _carry_before(summary, "_range_max", "max")
    joined = within.join(carry, ["part", "_range"])
    prior = F.greatest(F.col("_prior"), F.col("_carry"))
    ooo = F.col("_t").isNotNull() & F.coalesce(F.col("_t") < prior, F.lit(False))
    return joined.groupBy("part").agg(F.count(F.lit(1)).alias("n_records"),
                                     F.count(F.when(ooo, 1)).alias("n_out_of_order"))


def repair_event_time(log: DataFrame, now: str = "2026-04-01 00:00:00",
                      seq_range: int = SEQ_RANGE, opening: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """Event time per record: its valid transaction time, else the last valid time
    before it in the same partition (by seq), else ``now``. ``opening`` has the
    ``last_valid`` time of each partition's earlier records, where there is one."""
    recs = (_ranged(log.select("part", "seq", "transaction_time"), seq_range, tasks)
            .dropDuplicates(["part", "_range", "seq"])
            .withColumn("_t", F.when(is_valid_time(), F.col("transaction_time"))))
    before = Window.partitionBy("part", "_range").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    within = recs.withColumn("_prior", F.last("_t", ignorenulls=True).over(before))
    summary = recs.groupBy("part", "_range").agg(
        F.max_by("_t", F.when(F.col("_t").isNotNull(), F.col("seq"))).alias("_range_last"))
    carry = _carry_before(summary, "_range_last", "last")
    if opening is not None:
        carry = carry.join(opening, "part", "left").select(
            "part", "_range", F.coalesce("_carry", "last_valid").alias("_carry"))
    joined = within.join(carry, ["part", "_range"])
    event = F.coalesce(F.col("_t"), F.col("_prior"), F.col("_carry"), utc_instant(now))
    return joined.select("part", "seq", "transaction_time", event.alias("event_time"))
