"""Table access shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancekeeper import schema as S
from balancekeeper.runtime import table_path

_SCHEMAS = {
    "txn_log": S.LOG_RECORD,
    "txn_messages": S.MESSAGE,
    "balance_changelog": S.MESSAGE,
    "serving_balances": S.BALANCE,
    "accounts": S.ACCOUNT,
    "posting_schedule": S.POSTING_STEP,
    "writer_schemas": S.WRITER_SCHEMA,
    "writer_schemas_next": S.WRITER_SCHEMA,
    "txn_backlog": S.MESSAGE,
    "balance_runs": S.BALANCE_UPDATE,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a ledger table with its declared schema (nothing is inferred)."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(data_dir, name))


def batch_number(batch_id: int | None, out: str | None) -> int:
    """The number of a batch; only a job with a folder of its own may leave it out."""
    if batch_id is None and out is not None:
        raise ValueError("give each batch in a kept folder its own batch_id")
    return int(batch_id or 0)


def txn_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_log")
