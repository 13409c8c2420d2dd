"""Record schemas of the ledger and the names used across the package."""

from pyspark.sql import types as T

# Transaction kinds in the wire order of the record enum (index 0, 1, 2).
TRANSACTION_TYPES = ("OPENING", "WITHDRAW", "DEPOSIT")
# Kinds that add their amount to the balance; WITHDRAW subtracts it.
CREDIT_TYPES = ("OPENING", "DEPOSIT")

# The five payload fields of a transaction record, in record order.
PAYLOAD = ["transaction_type", "customer_id", "amount", "is_fraud", "transaction_time"]

TRANSACTION = T.StructType([
    T.StructField("transaction_type", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("is_fraud", T.BooleanType()),
    T.StructField("transaction_time", T.TimestampType()),
])

# A decoded log record: its position in the log plus the payload.
LOG_RECORD = T.StructType([
    T.StructField("part", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("log_time", T.TimestampType()),
] + list(TRANSACTION.fields))

BALANCE = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
])

# Columns of a framed message as a log reader delivers it.
MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# A balance message with its place in the run of the balance job that wrote it.
BALANCE_UPDATE = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("log_until", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

WRITER_SCHEMA = T.StructType([
    T.StructField("schema_id", T.IntegerType()),
    T.StructField("subject", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("schema_text", T.StringType()),
])

POSTING_STEP = T.StructType([
    T.StructField("step", T.IntegerType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("is_fraud", T.BooleanType()),
])

ACCOUNT = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("opened_at", T.TimestampType()),
])

# Exact money type for sums: two decimals, 16 integer digits per amount.
MONEY = T.DecimalType(18, 2)
