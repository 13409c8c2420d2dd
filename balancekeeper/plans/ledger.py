"""Batch jobs over the decoded transaction log (``txn_log``)."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from balancekeeper.functions import audit_line, is_valid, is_well_formed
from balancekeeper.operators import audits, fraud, statements, stats
from balancekeeper.operators.balances import balances
from balancekeeper.operators.conform import branch, with_reason
from balancekeeper.operators.fold import ordered_fold
from balancekeeper.operators.history import transaction_history
from balancekeeper.operators.records import one_per_position, sort_tasks
from balancekeeper.operators.running import overdraft_episodes as _overdraft_episodes
from balancekeeper.operators.running import running_balances as _running_balances
from balancekeeper.plans.common import batch_number, read_table, txn_log
from balancekeeper.runtime import job_dir, table_path
from balancekeeper.schema import LOG_RECORD
from balancekeeper.sources.files import extent, write_once
from balancekeeper.sources.tables import apply_batch, current_version, next_version
from balancekeeper.sources.log import archive_by_partition, read_archive

logger = logging.getLogger(__name__)

def account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's balance from the whole log, computed without side effects."""
    return balances(txn_log(spark, data_dir))


def backfill_balances(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Recompute all balances from the whole log as a new version of the balance table.

    Readers take the greatest complete version, so a run with the same folder ``out``
    replaces the previous table without deleting it.

    The number of rejected rows (rows that are not valid transactions, as read)
    is observed during the same pass and written beside the table.
    """
    src = txn_log(spark, data_dir)
    obs = Observation("backfill")
    observed = src.observe(obs, F.count(F.lit(1)).alias("rows"),
                           F.count(F.when(~F.coalesce(is_valid(), F.lit(False)), 1)).alias("rejected"))
    out = out or job_dir(spark, "balances")
    version = next_version(spark, f"{out}/table")
    write_once(spark, balances(observed).write, version)
    metrics = obs.get or {"rows": 0, "rejected": 0}  # an empty log observes nothing
    logger.info("backfill_balances: %s", metrics)
    spark.createDataFrame([(json.dumps(metrics),)], "metrics string").coalesce(1) \
        .write.text(f"{out}/metrics/{version.rsplit('/', 1)[1]}")
    return current_version(spark, f"{out}/table")


def balance_as_of(spark, data_dir, as_of: str = "2026-02-15 00:00:00"):
    return statements.balance_as_of(txn_log(spark, data_dir), as_of)


def monthly_statements(spark, data_dir):
    return statements.monthly_statements(txn_log(spark, data_dir))


def negative_balances(spark, data_dir):
    return statements.negative_balances(txn_log(spark, data_dir))


def top_balances(spark, data_dir, k: int = 100):
    return statements.top_balances(txn_log(spark, data_dir), k)


def largest_withdrawals(spark, data_dir, k: int = 100):
    return statements.largest_withdrawals(txn_log(spark, data_dir), k)


def opening_anomalies(spark, data_dir):
    return statements.opening_anomalies(txn_log(spark, data_dir))


def customer_activity(spark, data_dir):
    return statements.customer_activity(txn_log(spark, data_dir))


def dormant_customers(spark, data_dir, cutoff: str = "2026-03-01 00:00:00"):
    return statements.dormant_customers(txn_log(spark, data_dir), cutoff)


def daily_closing_balances(spark, data_dir):
    return statements.daily_closing_balances(txn_log(spark, data_dir))


def ledger_total_daily(spark, data_dir):
    return statements.ledger_total_daily(txn_log(spark, data_dir))


def running_balances(spark, data_dir, bucket: str = "hour"):
    log = txn_log(spark, data_dir)
    return _running_balances(log, bucket, sort_tasks(log))


def overdraft_episodes(spark, data_dir, bucket: str = "hour"):
    log = txn_log(spark, data_dir)
    return _overdraft_episodes(log, bucket, sort_tasks(log))


def ordered_double_fold(spark, data_dir):
    log = txn_log(spark, data_dir)
    return ordered_fold(log, tasks=sort_tasks(log))


def fraud_summary_daily(spark, data_dir):
    return fraud.fraud_summary_daily(txn_log(spark, data_dir))


def fraud_share_by_customer(spark, data_dir):
    return fraud.fraud_share_by_customer(txn_log(spark, data_dir))


def fraud_only_customers(spark, data_dir):
    return fraud.fraud_only_customers(txn_log(spark, data_dir))


def refused_amounts(spark, data_dir):
    return fraud.refused_amounts(txn_log(spark, data_dir))


def event_time_lag_quantiles(spark, data_dir):
    return stats.event_time_lag_quantiles(txn_log(spark, data_dir))


def approx_distinct_customers_daily(spark, data_dir):
    return stats.approx_distinct_customers_daily(txn_log(spark, data_dir))


def heavy_hitter_customers(spark, data_dir, share: float = 0.01):
    return stats.heavy_hitter_customers(txn_log(spark, data_dir), share)


def balance_quantiles(spark, data_dir):
    return stats.balance_quantiles(txn_log(spark, data_dir))


def offset_gaps(spark, data_dir):
    return audits.offset_gaps(txn_log(spark, data_dir))


def redelivered_records(spark, data_dir):
    return audits.redelivered_records(txn_log(spark, data_dir))


def repeated_payloads(spark, data_dir):
    return audits.repeated_payloads(txn_log(spark, data_dir))


def late_arrivals(spark, data_dir, max_lag: str = "24 hours"):
    return audits.late_arrivals(txn_log(spark, data_dir), max_lag)


def out_of_order_rows(spark, data_dir):
    log = txn_log(spark, data_dir)
    return audits.out_of_order_rows(log, tasks=sort_tasks(log))


def repair_event_time(spark, data_dir, now: str = "2026-04-01 00:00:00"):
    log = txn_log(spark, data_dir)
    return audits.repair_event_time(log, now, tasks=sort_tasks(log))


def audit_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every clean, well-formed record as one line of JSON text; return (part, seq, line)."""
    src = txn_log(spark, data_dir)
    recs = one_per_position(src.filter(is_well_formed() & ~F.col("is_fraud")))
    lines = recs.select("part", "seq", audit_line().alias("line"))
    out = job_dir(spark, "audit_json")
    lines.select("line").write.option("compression", "gzip").text(out)
    return lines


def quarantine_invalid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write conformed and quarantined records as two folders in one pass; return the quarantine.

    The file's own columns are checked first: one that lacks a required column fails before any
    job starts, and absent amounts and fraud flags take their defaults.
    """
    path = table_path(data_dir, "txn_log")
    held = set(spark.read.parquet(path).columns)
    log = spark.read.schema(T.StructType([f for f in LOG_RECORD.fields if f.name in held])).parquet(path)
    outcome = F.when(F.col("reason").isNull(), "conformed").otherwise("quarantined")
    records = with_reason(log).withColumn("outcome", outcome)
    out = job_dir(spark, "conform")
    records.write.partitionBy("outcome").parquet(out)
    return (spark.read.schema(records.schema).parquet(out)
            .filter(F.col("outcome") == "quarantined").select("part", "seq", "reason"))


def split_fraud_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch well-formed records into fraud (0) and clean (1) outputs, written as two folders."""
    recs = one_per_position(txn_log(spark, data_dir).filter(is_well_formed()))
    labelled = branch(recs, F.col("is_fraud"), ~F.col("is_fraud"))
    out = job_dir(spark, "branches")
    labelled.write.partitionBy("branch").parquet(out)
    return spark.read.schema(labelled.schema).parquet(out).select("part", "seq", F.col("branch").cast("int"))


def archive_log_by_partition(spark: SparkSession, data_dir: str, batch_id: int | None = None,
                             out: str | None = None) -> DataFrame:
    """Archive the log, one folder per log partition, compressed, safe to retry.

    A further batch in the same folder ``out`` adds what the log has gained since.
    """
    batch_id, source = batch_number(batch_id, out), extent(spark, table_path(data_dir, "txn_log"))
    out = out or job_dir(spark, "archive")
    archive_by_partition(txn_log(spark, data_dir), out, batch_id, source=source)
    return read_archive(spark, out)


def merged_account_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer IDs on two or more account rows, with rows and distinct open times."""
    acc = read_table(spark, data_dir, "accounts")
    return (acc.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                           F.countDistinct("opened_at").alias("n_opened"))
            .filter(F.col("n_rows") >= 2))


def apply_transactions_to_table(spark: SparkSession, data_dir: str, batch_id: int | None = None,
                                out: str | None = None) -> DataFrame:
    """Merge the log's net clean amounts into the stored balance table.

    The merged table is written as version ``v=<batch_id>`` of the table
    folder, in place of the previous version for readers; applying a batch
    whose version exists already is a no-op, so a rerun never adds the same
    batch twice.
    """
    batch_id, source = batch_number(batch_id, out), extent(spark, table_path(data_dir, "txn_log"))
    prior = read_table(spark, data_dir, "serving_balances")
    target = out or job_dir(spark, "balance_table")
    apply_batch(spark, target, prior, txn_log(spark, data_dir), batch_id, source)
    return current_version(spark, target)


def fraud_feature_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Table of every valid transaction with its customer's history just before it, for fraud models.

    It is written once to ``out``; a call with the same folder and an unchanged log reads it back.
    """
    path = f"{out or job_dir(spark, 'fraud_features')}/features"
    log = txn_log(spark, data_dir)
    features = transaction_history(log, sort_tasks(log))
    write_once(spark, features.write, path, source=extent(spark, table_path(data_dir, "txn_log")))
    return spark.read.schema(features.schema).parquet(path)


def fraud_flag_model(spark: SparkSession, data_dir: str, split: str = "2026-03-01 00:00:00") -> DataFrame:
    """Train on records logged before ``split``, score those on or after it.

    The feature table is written once and reread, which cuts its lineage for
    both training passes and scoring. The trained model and the scores are
    saved under the job's folder.
    """
    from balancekeeper.operators import fraud_model as fm
    out = job_dir(spark, "fraud_model")
    log = txn_log(spark, data_dir)
    tasks = sort_tasks(log)
    fm.features(log, tasks).write.parquet(f"{out}/features")
    feats = spark.read.parquet(f"{out}/features")
    before, after = fm.split_at(feats, split)
    model = fm.train(before, tasks=tasks)
    model.write().save(f"{out}/model")
    fm.score(model, after).write.parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")
