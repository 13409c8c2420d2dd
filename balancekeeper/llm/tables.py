"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from balancekeeper.runtime import job_dir

# Batches of long texts exist several times over, in the executor and in its Python workers, so they
# are kept small. A written table needs its shuffle files no more, so they go at once.
FRUGAL = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@contextmanager
def frugal(spark: SparkSession):
    """Run jobs that write whole tables in this block with less memory and disk."""
    before = {name: spark.conf.get(name, None) for name in FRUGAL}
    for name, value in FRUGAL.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under ``spark.checkpoint.dir`` and read back.

    This cuts the lineage, survives lost executors and gives the optimizer real sizes,
    so that it broadcasts the table only where its files are small.
    """
    path = job_dir(df.sparkSession, name)
    with frugal(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
