"""Jobs that work on the stored state of a balance job: repair its topic, move it to a new checkpoint.

Run them while the balance job is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancekeeper.operators.balances import latest_by_key
from balancekeeper.plans.streams import BALANCE_TOPIC
from balancekeeper.runtime import job_dir
from balancekeeper.sources.changelog import current_balances
from balancekeeper.sources.files import children, exists, write_once
from balancekeeper.sources.messages import Registry, decode_balances, encode_balances
from balancekeeper.sources.topics import MESSAGE_LOG, write_folder
from balancekeeper.streaming.balances import start_balance_job
from balancekeeper.streaming.stored import counted_positions, merge_bitmaps, stored_balances


def republish_lost_balances(spark: SparkSession, checkpoint: str, topic: str, registry: Registry) -> DataFrame:
    """Publish again each balance that the topic's folder lacks or has only in an older state.

    Compares the state in the balance job's ``checkpoint`` with every customer's last message and
    appends one message per difference, as a batch with a number below zero, which the balance job
    never uses. Returns the differences: customer_id, published (null if missing), balance.
    """
    columns = ["value", "topic", "partition", "timestamp"]
    if exists(spark, topic):
        messages = spark.read.schema(MESSAGE_LOG).parquet(topic)
    else:
        messages = spark.createDataFrame([], MESSAGE_LOG)
    last = latest_by_key(messages.select("key", "offset", *columns), "key", ["offset"], ["offset", *columns])
    published = decode_balances(last, registry).select("customer_id", F.col("amount").alias("published"))
    balances = stored_balances(spark, checkpoint).select("customer_id", F.col("balance").cast("double").alias("balance"))
    differing = (balances.join(published, "customer_id", "left").select("customer_id", "published", "balance")
                 .filter(~F.col("published").eqNullSafe(F.col("balance"))))
    # Written before the messages, which would otherwise change what is compared.
    found = job_dir(spark, "lost_balances")
    differing.write.parquet(found)
    lost = spark.read.schema(differing.schema).parquet(found)
    if not lost.isEmpty():
        batch = min([int(name.split("=")[1]) for name in children(spark, topic) if name.startswith("batch=")] + [0]) - 1
        framed = encode_balances(lost.withColumnRenamed("balance", "amount"), registry, f"{BALANCE_TOPIC}-value")
        write_folder(framed.withColumn("timestamp", F.current_timestamp()), topic, batch, BALANCE_TOPIC, F.xxhash64("key"),
                     source=found)
    return lost


def move_balance_job(spark: SparkSession, previous: str, log: DataFrame, out: str,
                     state_partitions: int | None = None) -> DataFrame:
    """Go on with the balance job of folder ``previous`` in the new folder ``out``, without replaying its log.

    A streaming query keeps its number of state partitions for ever, so another number needs a new
    checkpoint. The new job starts from the stored balances, exact to the cent, and from the counted log
    positions, kept as bitmaps; records of ``log`` (a stream) at those positions don't count again.
    ``previous`` stays as it is, ready to go on if the move fails. A further call with the same ``out``
    resumes the new job. Returns customer_id, carried (the balance taken over, or null) and amount.
    """
    carried, counted, checkpoint = f"{out}/carried/balances", f"{out}/carried/positions", f"{previous}/checkpoint"
    balances, positions = stored_balances(spark, checkpoint), counted_positions(spark, checkpoint)
    if exists(spark, f"{previous}/carried/positions"):  # that job was moved before
        positions = merge_bitmaps(positions.unionByName(
            spark.read.schema(positions.schema).parquet(f"{previous}/carried/positions")))
    write_once(spark, balances.write, carried, source=previous)
    write_once(spark, positions.write, counted, source=previous)
    start_balance_job(log, f"{out}/changelog", f"{out}/checkpoint", state_partitions=state_partitions,
                      opening=spark.readStream.schema(balances.schema).parquet(carried),
                      counted=spark.read.schema(positions.schema).parquet(counted)).awaitTermination()
    before = spark.read.schema(balances.schema).parquet(carried)
    return (current_balances(spark, f"{out}/changelog")
            .join(before.select("customer_id", F.col("balance").cast("double").alias("carried")), "customer_id", "left")
            .select("customer_id", "carried", "amount"))
