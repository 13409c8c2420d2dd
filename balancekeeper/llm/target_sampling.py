"""Draw the documents of a corpus that resemble a target set of texts.

Texts are bags of word runs ("features"), counted in a fixed number of buckets. A bucket's
gain is the logarithm of how much more often the target holds it than the corpus. A
document's weight is the sum of its features' gains, and adding Gumbel noise to the weights
makes the documents with the highest scores a random draw in proportion to importance.

A feature's bucket is its CRC-32, so that any other program finds the same one. The checksums
are computed for many features at once: features of equal length form a matrix of bytes, and
each column updates the checksums of all its rows.

Rules: null and empty texts have no features and the weight 0. Only documents with
``least_words`` words can be drawn. Words are runs of ASCII letters, digits and all non-ASCII
characters, and the case of ASCII letters doesn't count. An empty corpus gives no rows, and an
empty target still gives every bucket a gain. Rows that share an id share their noise.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancekeeper.llm.buffers import lower_case, ranges, slices, text_bytes, word_places
from balancekeeper.operators.numbering import number_rows

# Longer features are so rare that a matrix would hold one row.
LONGEST_COLUMNS = 96


def _crc_steps() -> np.ndarray:
    """What one byte does to a CRC-32 (reflected polynomial 0xEDB88320), for all 256 bytes."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, step >> 1 ^ np.uint32(0xEDB88320), step >> 1)
    return step.astype(np.uint32)


_STEPS = _crc_steps()


def checksums(values: pa.Array) -> np.ndarray:
    """The unsigned CRC-32 of every value of a binary column."""
    raw, at = text_bytes(values)
    size = np.diff(at)
    crc = np.zeros(len(size), np.uint32)
    order = np.argsort(size, kind="stable")
    lengths, first = np.unique(size[order], return_index=True)
    for length, rows in zip(lengths.tolist(), np.split(order, first[1:])):
        if length > LONGEST_COLUMNS:
            crc[rows] = [zlib.crc32(raw[at[r]:at[r + 1]]) for r in rows]
            continue
        state = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in raw[at[rows] + np.arange(length)[:, None]]:
            state = state >> 8 ^ _STEPS[(state ^ column) & 0xFF]
        crc[rows] = ~state
    return crc


def feature_buckets(texts: pa.Array, most_words: int, buckets: int):
    """The bucket and the text of every feature, and the number of words of every text."""
    raw, offsets = text_bytes(texts)
    start, end, at, _ = word_places(raw, offsets, letters_only=True)
    n_words, size = np.diff(at), end - start
    # All words in a row, each with a space behind it, so that every run of words is a slice.
    spaced = np.append(lower_case(raw), np.uint8(32))[ranges(start, size + 1)]
    ends = np.concatenate(([0], np.cumsum(size + 1)))
    spaced[ends[1:] - 1] = 32
    text_end = np.repeat(at[1:], n_words)
    found, owner = [], []
    for k in range(1, most_words + 1):
        head = np.flatnonzero(np.arange(len(start)) + k <= text_end)
        length = ends[head + k] - 1 - ends[head]
        data = spaced[ranges(ends[head], length)]
        cuts = np.concatenate(([0], np.cumsum(length))).astype(np.int32)
        runs = pa.Array.from_buffers(pa.binary(), len(head), [None, pa.py_buffer(cuts), pa.py_buffer(data)])
        distinct = runs.dictionary_encode()
        found.append((checksums(distinct.dictionary) % np.uint32(buckets))[distinct.indices.to_numpy()])
        owner.append(np.searchsorted(at, head, side="right") - 1)
    return np.concatenate(found).astype(np.int64), np.concatenate(owner), n_words


def bucket_counts(texts: DataFrame, text: str, most_words: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, "text"):
            total += np.bincount(feature_buckets(batch.column("text"), most_words, buckets)[0], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    counts = (texts.select(F.col(text).alias("text")).mapInArrow(count, "bucket bigint, n bigint")
              .groupBy("bucket").agg(F.sum("n").alias("n")))
    out = np.zeros(buckets, np.int64)
    for row in counts.collect():  # at most one row per bucket
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's smoothed share in the target over that in the corpus."""
    n, own, wanted = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (own + n) / ((s + 1.0) * (wanted + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weigh(gains: np.ndarray, most_words: int):
    def run(batches):
        for batch in slices(batches, "text"):
            bucket, owner, n_words = feature_buckets(batch.column("text"), most_words, len(gains))
            n = batch.num_rows
            # Sums of integers below 2^53 are exact in doubles.
            weight = np.bincount(owner, weights=gains[bucket], minlength=n).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words.astype(np.int64)),
                 pa.array(np.bincount(owner, minlength=n).astype(np.int64)), pa.array(weight)],
                names=["doc_id", "n_words", "n_features", "weight"])
    return run


def importance_draw(docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024, most_words: int = 1,
                    buckets: int = 10_000, least_words: int = 20, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) of every document.

    ``rank`` numbers the drawn documents from 1, the highest score first, ties by id; it is
    null for the others. ``percent`` of the documents that can be drawn are drawn.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    gains = bucket_gains(bucket_counts(docs, text, most_words, buckets),
                         bucket_counts(target, text, most_words, buckets))
    kind = rows.schema["doc_id"].dataType.simpleString()
    weighed = rows.mapInArrow(_weigh(gains, most_words), f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / F.lit(4294967296.0))))
    scored = (weighed.withColumn("score", F.col("weight") + noise)
              .withColumn("_out", F.col("n_words") < least_words).withColumn("_down", -F.col("score")))
    placed = number_rows(scored, ["_out", "_down", "doc_id"], name="_place")
    drawn = placed.filter(~F.col("_out")).count() * percent // 100
    return placed.select("doc_id", "n_words", "n_features", "weight", "score",
                         F.when(F.col("_place") < drawn, F.col("_place") + 1).alias("rank"))


def draw_documents(docs: DataFrame, target: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The drawn documents with all their columns; see :func:`importance_draw`."""
    drawn = importance_draw(docs, target, key=key, **options).filter("rank is not null")
    return docs.join(drawn.select(F.col("doc_id").alias(key)).distinct(), key, "left_semi")
