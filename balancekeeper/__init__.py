"""Ledger analytics on Spark: bank transactions in, customer balances out.

The package turns a partitioned, append-only log of bank transactions into
per-customer balances, statements and audits, with the same DataFrame
operators serving backfills (batch) and live data (Structured Streaming).

Subpackages:

* ``functions``  - column expressions: record validity, money, signed amounts,
  epoch milliseconds, JSON audit lines, and the small binary record codec
  used inside Arrow-batched UDFs.
* ``sources``    - readers and writers: the transaction log, framed binary
  messages, the balance changelog, file archives and the JDBC serving table.
* ``operators``  - DataFrame-to-DataFrame building blocks: one record per log
  position, balances, running balances, latest value per key, conformance,
  branching, posting expansion, event-time repair, ordered folds, audits and
  approximate statistics.
* ``streaming``  - Structured Streaming jobs with checkpointed state.
* ``plans``      - complete jobs with a ``(spark, data_dir)`` signature that
  read the ledger tables from ``data_dir`` and return their result.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]


def _ship_functions_by_value() -> None:
    """Serialize this package's functions by value into Spark's Python tasks.

    Arrow and pandas UDFs defined here then run on executors that do not have
    the package installed or on their path.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()
