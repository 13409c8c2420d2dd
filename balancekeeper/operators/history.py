"""What was known of a customer just before each of its transactions.

Features are sums over a customer's earlier records, some of them within a time limit, and are
split by customer and hour. A record's own hour holds the records shortly before it. Of the
hours before, each adds one row of totals, and only the hour in which a time limit starts is
needed record by record: so each record is also dealt to the hour in which it leaves the limit,
where it counts until its time is up. No task holds a whole customer, and no record meets the
records of its window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancekeeper.functions import is_valid, money, signed_money
from balancekeeper.operators.records import one_per_position, spread

HOUR_US = 3_600_000_000
DAY = 24  # hours


def _dealt(valid: DataFrame) -> DataFrame:
    """Every record in its own ``hour`` and, ``later`` by that many hours, where it leaves a time limit.

    ``at`` is its time or the end of the limit, in microseconds.
    """
    hour = F.floor(F.unix_seconds("log_time") / F.lit(3600))
    withdrawal = F.col("transaction_type") == "WITHDRAW"
    later = F.when(withdrawal & (money() != 0), F.array(F.lit(0), F.lit(1), F.lit(DAY))).otherwise(F.array(F.lit(0), F.lit(1)))
    return (valid.select("part", "seq", "customer_id", "is_fraud", withdrawal.alias("withdrawal"), signed_money().alias("signed"),
                         F.unix_micros("log_time").alias("at"), hour.alias("hour"), F.explode(later).alias("later"))
            .withColumns({"at": F.col("at") + F.col("later") * F.lit(HOUR_US), "hour": F.col("hour") + F.col("later")}))


def transaction_history(log: DataFrame, tasks: int | None = None) -> DataFrame:
    """Every valid record with its customer's history: the valid records with a smaller log time.

    ``n_hour`` counts those at most an hour older, ``withdrawn_day`` sums the withdrawals at most 24 hours
    older, ``n_fraud`` counts those flagged fraud, ``ms_since_last`` is the age of the newest (null without
    any) and ``balance`` sums the signed amounts of those not flagged.
    """
    # Copies of a record are dealt alike, so they meet in the partitioning that the windows need anyway.
    # The join below would look for null hours in one of its two inputs only; looking here lets both share one exchange.
    dealt = _dealt(log.filter(is_valid())).filter(F.col("hour").isNotNull())
    dealt = one_per_position(spread(dealt, "customer_id", "hour", tasks=tasks))
    own = F.col("later") == 0
    counts = dealt.withColumns({
        "n": F.when(own, 1), "withdrawn": F.when(own & F.col("withdrawal"), -F.col("signed")),
        "n_fraud": F.when(own, F.col("is_fraud").cast("int")), "last": F.when(own, F.col("at")),
        "balance": F.when(own & ~F.col("is_fraud"), F.col("signed")),
        "n_leaving": F.when(F.col("later") == 1, 1), "withdrawn_leaving": F.when(F.col("later") == DAY, -F.col("signed"))})

    hour = Window.partitionBy("customer_id", "hour").orderBy("at")
    earlier = hour.rangeBetween(Window.unboundedPreceding, -1)
    whole = hour.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def total(column: str, window):
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    def limited(name: str):
        """The hour's records so far, and those of the hour where the limit starts that are still within it."""
        return total(name, earlier) + total(f"{name}_leaving", whole) - total(f"{name}_leaving", earlier)
    within = counts.select(
        "part", "seq", "customer_id", "hour", "at", "is_fraud", "later", limited("n").alias("n_hour"),
        limited("withdrawn").alias("_withdrawn"), total("n_fraud", earlier).alias("_n_fraud"),
        total("balance", earlier).alias("_balance"), F.max("last").over(earlier).alias("_last")).filter(own)

    # Hours without a record of their own, only with leaving ones, need no totals.
    totals = (counts.groupBy("customer_id", "hour")
              .agg(*[F.sum(c).alias(c) for c in ("withdrawn", "n_fraud", "balance")], F.max("last").alias("last"))
              .filter(F.col("last").isNotNull()))
    hours = Window.partitionBy("customer_id").orderBy("hour")
    before, day_before = hours.rangeBetween(Window.unboundedPreceding, -1), hours.rangeBetween(1 - DAY, -1)
    opening = totals.select(
        "customer_id", "hour", total("withdrawn", day_before).alias("opening_withdrawn"),
        total("n_fraud", before).alias("opening_n_fraud"), total("balance", before).alias("opening_balance"),
        F.max("last").over(before).alias("opening_last"))

    def feature(name: str, kind: str):
        return (F.col(f"_{name}") + F.col(f"opening_{name}")).cast(kind)
    age = F.col("at") - F.greatest("_last", "opening_last")
    return within.join(opening, ["customer_id", "hour"]).select(
        "part", "seq", "n_hour", feature("withdrawn", "double").alias("withdrawn_day"),
        feature("n_fraud", "long").alias("n_fraud"), F.floor(age / F.lit(1000)).cast("long").alias("ms_since_last"),
        feature("balance", "double").alias("balance"), "is_fraud")
