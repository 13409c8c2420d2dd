"""Complete jobs over the ledger tables stored as ``<data_dir>/<table>.parquet``.

Every job takes ``(spark, data_dir)`` plus keyword parameters and returns a
DataFrame. Jobs with side effects (tables, changelogs, SQL loads) perform them
in a fresh folder under the session's shared folder and return what they wrote,
read back.
"""
