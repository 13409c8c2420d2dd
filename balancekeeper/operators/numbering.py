"""Number the rows of a large table in order and without gaps.

No task sees more than its own range of rows: the rows are sorted into ranges, and every
range starts where the counts of the ranges before it end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancekeeper.runtime import job_dir


def number_rows(df: DataFrame, order, within=(), name: str = "number") -> DataFrame:
    """Add ``name``: 0, 1, 2, ... in the given order, starting anew for each value of ``within``.

    ``order`` should tell rows apart, as equal rows get their numbers in any order and always
    share a range. The sorted rows are written to the shared folder first, so that a lost
    executor can't number them in another way the second time.
    """
    spark, order, within = df.sparkSession, list(order), list(within)
    path = job_dir(spark, "numbered")
    (df.repartitionByRange(*within, *order).sortWithinPartitions(*within, *order)
     .withColumn("_row", F.monotonically_increasing_id()).write.parquet(path))
    rows = (spark.read.schema(df.withColumn("_row", F.lit(0).cast("long")).schema).parquet(path)
            .withColumn("_range", F.shiftright("_row", 33)))
    # One row per range, and one more for each further value of ``within`` that it holds.
    starts = rows.groupBy("_range", *within).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select(
        F.col("_range").alias("_at"), *[F.col(c).alias(f"_in_{c}") for c in within],
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    same = F.col("_range") == F.col("_at")
    for c in within:
        same = same & F.col(c).eqNullSafe(F.col(f"_in_{c}"))
    return rows.join(starts, same).select(*df.columns, (F.col("_row") + F.col("_shift")).alias(name))
