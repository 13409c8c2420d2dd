"""Remove passages that stand in an earlier place of the corpus.

Texts are cut into sentences, and lines end sentences too. Every sentence is normalised and
hashed, the digests are grouped over all documents, and each sentence's earliest occurrence
stays: the one in the document with the smallest id, then the first in that document. A
passage is a run of neighbouring sentences that all occurred before. Passages of at least
``least_words`` words are removed. Shorter ones are what ordinary texts share, such as
greetings and license lines; they stay and are listed, so that a caller can remove them too.

Rules: sentences are compared in lower case and with single spaces, whatever their length. All
spans are character offsets in the original text. A null text is empty, a null id ranks
first. Of rows that repeat an id, the text's hash decides which comes first; rows that also
repeat the text are one document and keep the same sentences. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancekeeper.llm.buffers import slices
from balancekeeper.llm.tables import written

# A full stop counts only before white space, so that numbers and addresses stay whole.
SENTENCE_END = re.compile(r"""(?:[.!?]["')\]]*(?=\s)|[。！？]|\n)\s*""")
SPANS = "array<struct<start: bigint, end: bigint>>"


def sentences(text: str):
    """(start, end) of each sentence with the white space behind it; together they cover the text."""
    start = 0
    for end in [m.end() for m in SENTENCE_END.finditer(text)] + [len(text)]:
        if end > start:
            yield start, end
        start = end


def _hash_sentences(batches):
    for batch in slices(batches, "text"):
        which, starts, ends, digests = [], [], [], []
        for i, text in enumerate(batch.column("text").to_pylist()):
            for start, end in sentences(text or ""):
                plain = " ".join(text[start:end].lower().split())
                which.append(i)
                starts.append(start)
                ends.append(end)
                digests.append(hashlib.blake2b(plain.encode(), digest_size=16).digest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(which, pa.int64())), pa.array(starts, pa.int64()),
             pa.array(ends, pa.int64()), pa.array(digests, pa.binary())], names=["id", "start", "end", "digest"])


def passages(text: str, repeated, least_words: int) -> tuple[list, list]:
    """Runs of neighbouring repeated sentences as spans: those with enough words, and the others."""
    runs: list[list[int]] = []
    for start, end in repeated:
        if runs and runs[-1][1] == start:
            runs[-1][1] = end
        else:
            runs.append([start, end])
    long, short = [], []
    for start, end in runs:
        found = long if len(text[start:end].split()) >= least_words else short
        found.append({"start": start, "end": end})
    return long, short


def _cut(least_words: int):
    def run(batches):
        for batch in slices(batches, "text"):
            kept, removed, short = [], [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("repeated").to_pylist()):
                text, parts, at = text or "", [], 0
                long, rest = passages(text, [(s["start"], s["end"]) for s in spans or ()], least_words)
                for span in long:
                    parts.append(text[at:span["start"]])
                    at = span["end"]
                kept.append("".join([*parts, text[at:]]))
                removed.append(long)
                short.append(rest)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(kept, pa.string()), pa.array(removed, kind), pa.array(short, kind)],
                names=["id", "text", "removed", "short_repeats"])
    return run


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                           least_words: int = 30) -> DataFrame:
    """(key, text, removed, short_repeats): the remaining text, and spans of the original one.

    With ``least_words=1`` every repeated sentence is removed.
    """
    rows = docs.select(F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("hash")).alias("id"),
                       F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    units = written(rows.mapInArrow(_hash_sentences, f"id {kind}, start bigint, end bigint, digest binary"), "sentences")
    # Reduced in every task first, so a sentence in a third of all documents is no burden; the
    # written result lets Spark split the join for such a sentence.
    place = F.struct(F.col("id"), F.col("start"))
    first = written(units.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                    .filter(~F.col("first").eqNullSafe(F.col("last"))).select("digest", "first"), "first-sentences")
    repeated = (units.join(first, "digest").filter(~place.eqNullSafe(F.col("first")))
                .groupBy("id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("repeated")))
    cut = rows.join(repeated, "id", "left").select("id", "text", "repeated").mapInArrow(
        _cut(least_words), f"id {kind}, text string, removed {SPANS}, short_repeats {SPANS}")
    return cut.select("id.key", "text", "removed", "short_repeats").toDF(key, text, "removed", "short_repeats")
