"""Framed binary messages: decode by writer schema, encode with the current one.

A message value is a zero byte, the writer-schema ID (4 bytes, big-endian) and
the record body. Header checks run as Spark expressions; bodies are decoded
column-wise from the Arrow buffers of each batch (``mapInArrow``), with no
Python object per message; encoding writes whole batches the same way. Writer schemas
come from a registry table (schema_id, subject, version, schema_text); a topic's
schemas are those of subject ``<topic>-value``. Fields a writer schema lacks take
the default of the subject's latest (reader) schema.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from balancekeeper.functions.record_arrow import decode_column, encode_column
from balancekeeper.functions.record_codec import parse_record_schema

# Largest epoch milliseconds that fit a timestamp (microseconds in a long).
_MAX_TIMESTAMP_MILLIS = (2 ** 63 - 1) // 1000

# The registry is configuration; it is shipped to tasks only below this size.
MAX_REGISTRY_ROWS = 10_000

DECODED = T.StructType([
    T.StructField("transaction_type", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("is_fraud", T.BooleanType()),
    T.StructField("transaction_time", T.LongType()),
    T.StructField("ok", T.BooleanType()),
])
_FIELDS = [f.name for f in DECODED.fields if f.name != "ok"]


class Registry:
    """Writer schemas by ID, each paired with its subject's latest (reader) schema."""

    def __init__(self, rows):
        by_subject = {}
        for r in rows:
            by_subject.setdefault(r["subject"], []).append(r)
        self.ids_by_subject = {}
        self.codecs = {}
        for subject, group in by_subject.items():
            latest = max(group, key=lambda r: r["version"])
            reader = parse_record_schema(latest["schema_text"])
            self.ids_by_subject[subject] = sorted(int(r["schema_id"]) for r in group)
            for r in group:
                self.codecs[int(r["schema_id"])] = (parse_record_schema(r["schema_text"]), reader)
        self.rows = {int(r["schema_id"]): r for r in rows}

    @classmethod
    def load(cls, registry: DataFrame) -> "Registry":
        n = registry.count()
        if n > MAX_REGISTRY_ROWS:
            raise ValueError(f"schema registry has {n} rows; at most {MAX_REGISTRY_ROWS} are shipped to tasks")
        return cls([r.asDict() for r in registry.select("schema_id", "subject", "version", "schema_text").collect()])

    def latest_id(self, subject: str) -> int:
        return max(self.ids_by_subject[subject], key=lambda i: self.rows[i]["version"])

    def known_ids(self, subject_col: Column) -> Column:
        """Array of schema IDs registered for the subject in ``subject_col``."""
        pairs = []
        for s, ids in self.ids_by_subject.items():
            pairs += [F.lit(s), F.array(*[F.lit(i) for i in ids])]
        if not pairs:
            return F.array().cast("array<bigint>")
        return F.try_element_at(F.create_map(*pairs), subject_col).cast("array<bigint>")


def schema_id(value: str = "value") -> Column:
    """The 4 big-endian bytes after the first one, as an integer."""
    return F.conv(F.hex(F.substring(F.col(value), 2, 4)), 16, 10).cast("long")


_ARROW_FIELDS = [("transaction_type", pa.string()), ("customer_id", pa.string()),
                 ("amount", pa.float64()), ("is_fraud", pa.bool_()), ("transaction_time", pa.int64())]


def _arrow_decoder(codecs, fields):
    """A ``mapInArrow`` function: append decoded fields and ``_ok`` to each batch."""
    def decode(batches):
        for batch in batches:
            sid = batch.column("_sid").to_numpy(zero_copy_only=False)
            header = batch.column("_header")
            ids = np.where(pd.isna(sid), -1, np.nan_to_num(sid, nan=-1)).astype(np.int64)
            ids[~np.asarray(header.is_null().to_numpy(zero_copy_only=False), dtype=bool)] = -1
            cols, ok = decode_column(batch.column("value"), ids, codecs, fields)
            arrays = list(batch.columns) + [cols[n] for n, _ in fields] + [pa.array(ok)]
            names = list(batch.schema.names) + [n for n, _ in fields] + ["_ok"]
            yield pa.RecordBatch.from_arrays(arrays, names=names)
    return decode


def decode_messages(messages: DataFrame, registry: Registry, subject: Column | None = None,
                    counts: tuple = ()) -> DataFrame:
    """All messages with ``reason`` (null when readable) and the decoded fields.

    Reasons, first match wins: ``null_value``; ``bad_magic`` (first byte not 0
    or fewer than 5 bytes); ``unknown_schema`` (ID not registered for the
    subject); ``bad_body`` (body incomplete, bad enum index, invalid UTF-8).
    Trailing bytes after a complete body are ignored. ``counts`` names further fields of the
    record, all of type long.
    """
    subj = subject if subject is not None else F.concat(F.col("topic"), F.lit("-value"))
    v = F.col("value")
    sid = schema_id()
    header = (F.when(v.isNull(), F.lit("null_value"))
              .when((F.length(v) < 5) | (F.substring(v, 1, 1) != F.lit(bytes([0]))), F.lit("bad_magic"))
              .when(~F.coalesce(F.array_contains(registry.known_ids(subj), sid), F.lit(False)),
                    F.lit("unknown_schema")))
    staged = messages.withColumn("_sid", sid).withColumn("_header", header)
    out_schema = T.StructType(list(staged.schema.fields) + list(DECODED.fields[:-1])
                              + [T.StructField(c, T.LongType()) for c in counts]
                              + [T.StructField("_ok", T.BooleanType())])
    decoded = staged.mapInArrow(_arrow_decoder(registry.codecs, [*_ARROW_FIELDS, *((c, pa.int64()) for c in counts)]),
                                out_schema)
    reason = F.coalesce(F.col("_header"), F.when(~F.col("_ok"), F.lit("bad_body")))
    return (decoded.withColumn("reason", reason)
            .select(*messages.columns, "reason", *_FIELDS, *counts))


def decode_outcomes(messages: DataFrame, registry: Registry) -> DataFrame:
    """Typed log records and rejects from transaction messages, told apart by ``outcome``.

    Every row carries part/seq/log_time from partition/offset/timestamp. Those with the
    outcome ``readable`` hold a record, those with ``rejected`` only a ``reason``. Written
    with ``partitionBy("outcome")``, both come from one pass over the messages.
    """
    d = decode_messages(messages, registry)
    ms = F.col("transaction_time")
    # Times beyond Spark's timestamp range (about 290,000 years) become null.
    in_range = ms.between(-_MAX_TIMESTAMP_MILLIS, _MAX_TIMESTAMP_MILLIS)
    return d.select(
        F.col("partition").alias("part"), F.col("offset").alias("seq"),
        F.col("timestamp").alias("log_time"), "transaction_type", "customer_id", "amount",
        "is_fraud", F.when(in_range, F.timestamp_millis(ms)).alias("transaction_time"), "reason",
        F.when(F.col("reason").isNull(), "readable").otherwise("rejected").alias("outcome"))


def decode_transactions(messages: DataFrame, registry: Registry) -> tuple[DataFrame, DataFrame]:
    """(typed log records, rejects) for jobs that use one of them; see :func:`decode_outcomes`.

    Rejects keep partition, offset and reason.
    """
    d = decode_outcomes(messages, registry)
    rows = d.filter(F.col("reason").isNull()).drop("reason", "outcome")
    rejects = d.filter(F.col("reason").isNotNull()).select(
        F.col("part").alias("partition"), F.col("seq").alias("offset"), "reason")
    return rows, rejects


def decode_balances(messages: DataFrame, registry: Registry) -> DataFrame:
    """Readable balance messages as (partition, offset, timestamp, key, customer_id, amount)."""
    d = decode_messages(messages, registry)
    return d.filter(F.col("reason").isNull()).select(
        "partition", "offset", "timestamp", "key", "customer_id", "amount")


def _arrow_encoder(schema_id_value: int, fields):
    """A ``mapInArrow`` function: append the framed ``value`` to each batch.

    Time fields arrive as epoch milliseconds in ``_ms``.
    """
    def encode(batches):
        for batch in batches:
            cols = {f.name: batch.column("_ms" if f.name == "transaction_time" else f.name)
                    for f in fields}
            value = encode_column(cols, fields, schema_id_value).cast(pa.binary())
            keep = [n for n in batch.schema.names if n != "_ms"]
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in keep] + [value],
                                             names=keep + ["value"])
    return encode


def encode_transactions(df: DataFrame, registry: Registry, subject: str) -> DataFrame:
    """Add ``value``: each well-formed transaction framed with the subject's latest schema.

    Rows must have all five fields and a known type (see ``is_well_formed``). Times may also
    be epoch milliseconds, which reach further than timestamps.
    """
    sid = registry.latest_id(subject)
    writer, _ = registry.codecs[sid]
    time = F.col("transaction_time")
    staged = df.withColumn("_ms", time if df.schema["transaction_time"].dataType == T.LongType() else F.unix_millis(time))
    out_schema = T.StructType([f for f in df.schema.fields] + [T.StructField("value", T.BinaryType())])
    return staged.mapInArrow(_arrow_encoder(sid, writer), out_schema)


def encode_balances(df: DataFrame, registry: Registry, subject: str) -> DataFrame:
    """Balance updates as changelog messages: the customer's UTF-8 bytes as key and the
    balance record (customer_id, amount) framed with the subject's latest schema."""
    sid = registry.latest_id(subject)
    writer, _ = registry.codecs[sid]
    staged = df.select("customer_id", "amount", F.lit(0).cast("long").alias("_ms"))
    out_schema = T.StructType([f for f in df.select("customer_id", "amount").schema.fields]
                              + [T.StructField("value", T.BinaryType())])
    framed = staged.mapInArrow(_arrow_encoder(sid, writer), out_schema)
    return framed.select(F.encode(F.col("customer_id"), "UTF-8").alias("key"), "value",
                         "customer_id", "amount")
