"""Find long byte strings that stand in an earlier document: bucket-pointer refinement.

A suffix array would bring equal strings together by sorting all suffixes. This operator
needs only to know which strings of ``LENGTH`` bytes occur in a document with a smaller id,
so it sorts few suffixes and refines only buckets that several documents share:

1. Every position has the bucket of its q-gram. Bucket identifiers of longer strings are
   refined from those of their halves: the identifier at a position is combined with the
   one at a later offset, and the result is used again for the next length.
2. Of the q-grams in each window of ``LENGTH`` bytes, the one with the smallest identifier
   is the window's anchor. Equal windows have equal anchors, so only anchors are sorted,
   about one in fifteen positions. A run of windows with one anchor is one suffix to sort.
3. Buckets with a single document are finished. In the others, runs are sorted on the
   refined identifier of all their bytes: a run that an earlier document also has is a match.
4. Runs that only share an anchor are refined on the identifiers of their single windows.

The text is shuffled once, to add the bytes of step 4 and to cut out the matches. A run that
repeats within the rows that a task reads at once is settled there, so that a passage of a
third of all documents puts few suffixes into one bucket.

Rules: null is the empty text. Bytes are UTF-8, and strings never cross documents. A string
counts where it also starts in a document with a smaller id, judged on the input. Rows
without an id keep all their bytes and remove none from others. Of rows that repeat an id,
a hash of the text decides which comes first; rows that also repeat the text are one document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancekeeper.llm.buffers import mix, ranges, slices, text_bytes
from balancekeeper.llm.tables import written

LENGTH, GRAM = 50, 20
# Open runs of a bucket that are refined together; larger buckets are split by window.
WIDE = 2048
_U64 = np.uint64
_A, _B = _U64(0x9E3779B97F4A7C15), _U64(0xC2B2AE3D27D4EB4F)


def _refine(bucket: np.ndarray, offset: int) -> np.ndarray:
    """Identifiers of longer strings, from those at each position and at a later offset."""
    return mix(bucket[:len(bucket) - offset] * _A + bucket[offset:] * _B)


def identifiers(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket identifiers of the GRAM and the LENGTH bytes from every position."""
    n = len(raw)
    padded = np.concatenate((raw, np.zeros(LENGTH + 14, np.uint8)))
    eight = np.ndarray((n + LENGTH,), dtype="<u8", buffer=padded, strides=(1,)).copy()
    sixteen = _refine(eight, 8)
    return _refine(sixteen, GRAM - 16)[:n], _refine(_refine(sixteen, 16), LENGTH - 32)[:n]


def window_runs(raw: np.ndarray, offsets: np.ndarray):
    """Runs of windows with one anchor: (document, first window, windows, anchor's bucket, run's identifier)."""
    gram, whole = identifiers(raw)
    place = _U64((1 << max(1, len(raw).bit_length())) - 1)
    least = (gram & ~place) | np.arange(len(raw), dtype=_U64)
    width, done = LENGTH - GRAM + 1, 1
    while done < width:  # sliding minimum by doubling
        step = min(done, width - done)
        least = np.minimum(least[:len(least) - step], least[step:])
        done += step
    windows = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    start = ranges(offsets[:-1], windows)
    anchor = (least[start] & place).astype(np.int64)
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(start)))
    low = start[first]
    run = mix(whole[low] * _A + whole[low + count - 1] * _B + count.astype(_U64))
    return np.searchsorted(offsets, low, side="right") - 1, low, count, gram[anchor[first]], run


def _ranks(key: pa.Array, text_hash: np.ndarray) -> np.ndarray:
    """Dense rank of each document (key, hash of its text)."""
    by_key = pc.rank(key, sort_keys="ascending", tiebreaker="dense").to_numpy()
    order = np.lexsort((text_hash, by_key))
    new = np.zeros(len(order), np.int64)
    new[1:] = (by_key[order][1:] != by_key[order][:-1]) | (text_hash[order][1:] != text_hash[order][:-1])
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


def _heads(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by the keys (most significant last) and the place in it where each row's group of
    equal keys but the first begins."""
    order = np.lexsort(keys)
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys[1:]])
    return order, np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))


def _bucket_runs(batches):
    """Runs of windows with their buckets.

    ``place`` is 256 times the first window plus the number of windows, which is negative for
    runs that an earlier document of the slice has. One short row for each run keeps the shuffle small.
    """
    for batch in slices(batches, "text"):
        raw, offsets = text_bytes(batch.column("text"))
        doc, low, count, gram, mark = window_runs(raw, offsets)
        rank = _ranks(batch.column("id").field("key"), batch.column("id").field("hash").to_numpy())[doc]
        # The smallest document stands for a run here; the others are settled already.
        order, head = _heads(rank, mark, gram)
        settled = np.zeros(len(order), bool)
        settled[order] = rank[order] > rank[order][head]
        # They need no comparison, so each gets a bucket of its own, which spreads a frequent run over all tasks.
        gram = np.where(settled, mix(gram + np.arange(len(gram), dtype=_U64)), gram)
        owner = pa.array(doc)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").field("key").take(owner), batch.column("id").field("hash").take(owner),
             pa.array((low - offsets[doc]) * 256 + np.where(settled, -count, count)),
             pa.array(gram.view(np.int64)), pa.array(mark.view(np.int64))], names=["key", "hash", "place", "gram", "mark"])


def _match_runs(batches):
    """Runs that an earlier document has and those to refine (``open``); rows come by bucket, identifier and document.

    A bucket is to be refined once runs of two documents are left in it. Until then its runs wait,
    which are those of a single document; afterwards three rows stand for all that came before.
    """
    held, told = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        n = batch.num_rows
        place, gram, mark = (batch.column(c).to_numpy() for c in ("place", "gram", "mark"))
        low = (place + 128) // 256
        count, number = place - low * 256, np.arange(n)
        document = [c for c in ("key", "hash") if c in batch.schema.names]

        def other_document(rows: np.ndarray) -> np.ndarray:
            rows = pa.array(rows)
            return np.logical_or.reduce([pc.not_equal(batch.column(c), batch.column(c).take(rows)).to_numpy(
                zero_copy_only=False) for c in document])

        new = np.ones(n, bool)
        new[1:] = gram[1:] != gram[:-1]
        bucket = np.cumsum(new) - 1
        first = np.flatnonzero(new)[bucket]
        new[1:] |= mark[1:] != mark[:-1]
        matched = other_document(np.maximum.accumulate(np.where(new, number, 0))) | (count < 0)
        further = ~matched & other_document(first)
        opened = ~matched & (np.bincount(bucket, weights=further) > 0)[bucket]
        fresh = number >= told
        rows = np.flatnonzero((matched | opened) & fresh)
        picked = pa.array(rows)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c).take(picked) for c in document), pa.array(low[rows].astype(np.int32)),
             pa.array(np.abs(count[rows]).astype(np.int32)), batch.column("gram").take(picked), pa.array(opened[rows])],
            names=[*document, "low", "count", "gram", "open"])
        last = np.flatnonzero((bucket == bucket[-1]) & ~matched)
        told = 0
        if len(last) and opened[last[0]]:  # a run of each of two documents, and the one that later runs may repeat
            last = np.unique([last[0], last[further[last]][0], np.flatnonzero(new)[-1]])
            told = len(last)
        held = batch.take(pa.array(last, pa.int64()))


def _open_strings(batches):
    """The bytes of each open run with its bucket; windows of wide buckets go one by one."""
    for batch in slices(batches, "text"):
        raw, offsets = text_bytes(batch.column("text"))
        lists = batch.column("runs")
        runs, doc = lists.flatten(), np.repeat(np.arange(batch.num_rows), pc.list_value_length(lists).to_numpy())
        low, count, gram = (runs.field(n).to_numpy() for n in ("low", "count", "gram"))
        wide = runs.field("wide").to_numpy(zero_copy_only=False)
        times = np.where(wide, count, 1)
        which = np.repeat(np.arange(len(low)), times)
        low = ranges(low.astype(np.int64), times)
        count, bucket = np.where(wide, 1, count)[which], gram[which].view(_U64).copy()
        start = offsets[doc[which]] + low
        if wide.any():
            whole = identifiers(raw)[1]
            bucket[wide[which]] ^= mix(whole[start[wide[which]]])
        size = count + LENGTH - 1
        at = np.concatenate(([0], np.cumsum(size))).astype(np.int32)
        data = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(at), pa.py_buffer(raw[ranges(start, size)])])
        yield pa.RecordBatch.from_arrays(
            [pa.array(bucket.view(np.int64)), batch.column("id").take(pa.array(doc[which])),
             pa.array(low.astype(np.int32)), data], names=["bucket", "id", "low", "data"])


def _match_windows(batches):
    """Windows that an earlier document of their bucket has; rows come ordered by bucket and document."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        fresh = 0
        if held is not None:
            fresh = held.num_rows
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        raw, offsets = text_bytes(batch.column("data"))
        windows = np.diff(offsets) - LENGTH + 1
        row = np.repeat(np.arange(batch.num_rows), windows)
        string = identifiers(raw)[1][ranges(offsets[:-1], windows)]
        bucket = batch.column("bucket").to_numpy()
        key, text_hash = batch.column("id").field("key"), batch.column("id").field("hash").to_numpy()
        rank = _ranks(key, text_hash)
        order, head = _heads(rank[row], string, bucket[row])
        place = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        matched = np.zeros(len(row), bool)
        matched[order] = rank[row][order] > rank[row][order][head]
        hit = np.flatnonzero(matched & (row >= fresh))
        new = np.ones(len(hit), bool)
        new[1:] = (hit[1:] != hit[:-1] + 1) | (row[hit][1:] != row[hit][:-1])
        first = np.flatnonzero(new)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(row[hit[first]])),
             pa.array((batch.column("low").to_numpy()[row[hit[first]]] + place[hit[first]]).astype(np.int32)),
             pa.array(np.diff(np.append(first, len(hit))).astype(np.int32))], names=["id", "low", "count"])
        # The last bucket may go on: hold the first row of each of its strings.
        sources = np.unique(row[order[np.unique(head)]])
        held = batch.take(pa.array(sources[bucket[sources] == bucket[-1]]))


def _cut(batches):
    """Cut the windows out of each text."""
    for batch in slices(batches, "text"):
        raw, offsets = text_bytes(batch.column("text"))
        lists = batch.column("runs")
        doc = np.repeat(np.arange(batch.num_rows), pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
        runs = lists.flatten()
        start = offsets[doc] + runs.field("low").to_numpy()
        change = (np.bincount(start, minlength=len(raw) + 1)
                  - np.bincount(start + runs.field("count").to_numpy() + LENGTH - 1, minlength=len(raw) + 1))
        gone = np.cumsum(change)[:-1] > 0
        left = np.concatenate(([0], np.cumsum(~gone)))[offsets]
        edge = np.concatenate(([False], gone, [False]))
        edge = np.flatnonzero(edge[1:] != edge[:-1])
        begin, end = edge[::2], edge[1::2]
        # A span that ends one text and goes on in the next belongs to both.
        inner = offsets[1:-1][(gone[np.minimum(offsets[1:-1], len(raw) - 1)] if len(raw) else np.zeros(len(offsets) - 2, bool))
                              & (offsets[1:-1] > 0) & (offsets[1:-1] < len(raw))]
        inner = np.setdiff1d(inner[gone[inner - 1]] if len(inner) else inner, begin)
        begin, end = np.sort(np.concatenate((begin, inner))), np.sort(np.concatenate((end, inner)))
        owner = np.searchsorted(offsets, begin, side="right") - 1
        at = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
        spans = pa.StructArray.from_arrays([pa.array(begin - offsets[owner]), pa.array(end - offsets[owner])],
                                           names=["start", "end"])
        kept = pa.Array.from_buffers(pa.binary(), batch.num_rows, [
            None, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(raw[~gone]))])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(at), spans), kept],
            names=["id", "n_bytes", "removed", "kept"])


def drop_repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, removed, kept): size, removed byte spans and remaining bytes of each text."""
    whole = F.coalesce(F.col(text), F.lit(""))
    # The hash only tells rows apart that repeat an id; elsewhere a constant takes no room.
    unique = docs.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1").isEmpty()
    text_hash = F.lit(0).cast("long") if unique else F.xxhash64(whole)
    rows = docs.select(F.struct(F.col(key).alias("key"), text_hash.alias("hash")).alias("id"), whole.alias("text"))
    id_kind = rows.schema["id"].dataType.simpleString()
    document = [f"key {docs.schema[key].dataType.simpleString()}", "hash bigint"][:1 if unique else 2]
    names = [d.split()[0] for d in document]
    dealt = rows.filter("id.key is not null").mapInArrow(
        _bucket_runs, f"key {docs.schema[key].dataType.simpleString()}, hash bigint, place bigint, gram bigint, mark bigint")
    runs = written(dealt.select(*names, "place", "gram", "mark").repartition("gram")
                   .sortWithinPartitions("gram", "mark", *names).mapInArrow(
        _match_runs, f"{', '.join(document)}, low int, count int, gram bigint, open boolean"), "window-runs")
    runs = runs.select(F.struct("key", F.lit(0).cast("long").alias("hash") if unique else "hash").alias("id"),
                       "low", "count", "gram", "open")
    wide = (runs.filter("open").groupBy("gram").count().filter(F.col("count") > WIDE)
            .select("gram", F.lit(True).alias("wide")))
    opened = (runs.filter("open").join(wide, "gram", "left").withColumn("wide", F.coalesce("wide", F.lit(False))).groupBy("id")
              .agg(F.collect_list(F.struct("low", "count", "gram", "wide")).alias("runs")))
    strings = (rows.join(opened, "id").select("id", "text", "runs")
               .mapInArrow(_open_strings, f"bucket bigint, id {id_kind}, low int, data binary"))
    refined = (strings.repartition("bucket").sortWithinPartitions("bucket", "id")
               .mapInArrow(_match_windows, f"id {id_kind}, low int, count int"))
    matches = (runs.filter("not open").select("id", "low", "count").union(refined)
               .groupBy("id").agg(F.collect_list(F.struct("low", "count")).alias("runs")))
    cut = rows.join(matches, "id", "left").select("id", "text", "runs").mapInArrow(
        _cut, f"id {id_kind}, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary")
    return cut.select(F.col("id.key").alias(key), "n_bytes", "removed", "kept")
