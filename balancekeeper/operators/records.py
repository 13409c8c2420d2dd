"""Selecting the records a job works on.

The log may deliver a record more than once; copies share ``(part, seq)`` and
are equal in every column. Equal payloads at different positions are separate
transactions and are never merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from balancekeeper.functions import is_counted, is_valid, is_well_formed, signed_money

POSITION = ["part", "seq"]
ROWS_PER_TASK = 1 << 19


def one_per_position(df: DataFrame, position=POSITION) -> DataFrame:
    """Keep one row per log position (part, seq).

    Copies of a record are equal in every column, so grouping by all columns
    keeps exactly one row per position. Floating-point columns are carried
    with ``first()`` instead of being grouping keys, because grouping would
    fold -0.0 into 0.0; values stay bit for bit. This plans as a hash
    aggregate (partial before the exchange, final after it), where ``first()``
    of string columns would need a sort. The exchange hashes the whole row,
    position included, so a hot customer's rows spread evenly over the tasks.
    """
    missing = [c for c in position if c not in df.columns]
    if missing:
        raise ValueError(f"rows lack position columns {missing}")
    floats = [f.name for f in df.schema.fields
              if isinstance(f.dataType, (T.FloatType, T.DoubleType))]
    if not floats:
        return df.distinct()
    keys = [c for c in df.columns if c not in floats]
    once = df.groupBy(*keys).agg(*[F.first(c).alias(c) for c in floats])
    return once.select(*df.columns)


def sort_tasks(log: DataFrame) -> int | None:
    """How many tasks should sort this log, so that none holds much more than ``ROWS_PER_TASK`` records.

    None for a log that any number of tasks can sort; Spark then chooses.
    """
    spark = log.sparkSession
    wanted = -(-log.count() // ROWS_PER_TASK)
    if wanted <= spark.sparkContext.defaultParallelism:
        return None
    return max(wanted, int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread(df: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """Partition by ``keys``, over exactly ``tasks`` tasks if given."""
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)


def well_formed_records(df: DataFrame) -> DataFrame:
    """Records with all five fields and a known type; amounts are not checked."""
    return df.filter(is_well_formed())


def valid_records(df: DataFrame) -> DataFrame:
    """Well-formed records whose amount is money; fraud included."""
    return df.filter(is_valid())


def counted_records(df: DataFrame) -> DataFrame:
    """Valid, non-fraud records with their exact signed amount as ``signed``."""
    return df.filter(is_counted()).withColumn("signed", signed_money())
