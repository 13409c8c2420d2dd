"""Token ids in ORC files.

Documents are ordered by id and encoded in range partitions, one file each. ORC stores the
ids as run-length encoded integers in stripes that readers take in parallel, with row
indexes and Bloom filters on the document id, so a lookup of a few documents reads a few
row groups. Rows carry the number of the file's ids before them; with the totals of the
files, which are one small row per file, every document's position in the whole corpus
follows without reading any ids.

Rules: a null text is empty, and every document ends with ``end_id``. Rows without an id
come first. Rows that repeat an id stay, in an order fixed by their texts.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balancekeeper.llm.buffers import slices
from balancekeeper.llm.tables import frugal
from balancekeeper.llm.tokens import with_end, worker_encoder

TOKEN_ROWS = "part int, doc_id {}, start_in_part bigint, n_tokens bigint, ids array<int>"
ENCODE_BYTES = 6 << 20


def _encode(tokenizer: str, end_id: int):
    def run(batches):
        encoder, part, start = worker_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text", ENCODE_BYTES):
            ids, at = with_end(*encoder.encode(batch.column("text")), end_id)
            n = len(at) - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, part, np.int32)), batch.column("doc_id"), pa.array(start + at[:-1]),
                 pa.array(np.diff(at)), pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids))],
                names=["part", "doc_id", "start_in_part", "n_tokens", "ids"])
            start += int(at[-1])
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id",
                      text: str = "text", files: int | None = None) -> None:
    """Encode ``docs`` with the tokenizer definition file ``tokenizer`` into a new folder."""
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    ordered = (rows.repartitionByRange(files, "doc_id") if files else rows.repartitionByRange("doc_id"))
    encoded = (ordered.sortWithinPartitions("doc_id", "text")
               .mapInArrow(_encode(definition, end_id), TOKEN_ROWS.format(kind)))
    with frugal(docs.sparkSession):
        (encoded.write.option("compression", "zstd")
         .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01")
         .option("orc.create.index", "true").orc(path))


def _checksums(batches):
    for batch in batches:
        lists = batch.column("ids")
        at, ids = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4")
        crc = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:])]
        names = [n for n in batch.schema.names if n != "ids"]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(crc, pa.int64())],
                                         names=[*names, "ids_crc32"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) from the files; ``start`` counts all ids before the document."""
    rows = spark.read.orc(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    parts = (rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return (rows.join(F.broadcast(parts), "part")  # one row per file
            .select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"))


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema if f.name != "ids"]
    return tokens.mapInArrow(_checksums, ", ".join([*kept, "ids_crc32 bigint"]))
