"""Pack tokenized documents into training sequences of several lengths.

Whole windows of the longest size are cut off long documents first. What remains of each
document is routed to the smallest context size that holds it and packed there: the
longest remainders open the sequences of their tier, and their gaps are filled with the
longest fitting remainders of this and the shorter tiers. A gap too small for a whole
remainder takes the beginning of one. So every sequence but the last of a task is full and
has the length of its tier. Sequences of a tier are dealt into steps of equal token counts.

Each task packs its own documents in bounded memory, without any shuffle; a task that runs
again gives the same sequences. Rules: a null text is empty, and every document ends with
``end_id``, so none is without tokens. Rows that repeat an id are packed like any others.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancekeeper.llm.buffers import slices
from balancekeeper.llm.tokens import with_end, worker_encoder

TIERS = (256, 512, 1024, 2048)
ENCODE_BYTES = 6 << 20


def pack_tiers(lengths, tiers=TIERS) -> tuple[list, list]:
    """Full sequences and what is left over, both as pieces (item, start, length).

    A sequence is (tier, [pieces]); the pieces left over hold less than the longest tier.
    """
    longest, full, pool = tiers[-1], [], []
    for item, n in enumerate(lengths):
        whole = n - n % longest
        full += [(longest, [(item, at, longest)]) for at in range(0, whole, longest)]
        if n > whole:
            pool.append((n - whole, item, whole))
    pool.sort()
    total = sum(p[0] for p in pool)
    while total >= tiers[0]:
        n = pool[-1][0]
        tier = next(t for t in tiers if t >= n)
        if total < tier:  # too little is left for this size
            tier = max(t for t in tiers if t <= total)
        gap, pieces = tier, []
        while gap:
            at = bisect_right(pool, (gap, float("inf"), 0)) - 1
            if at >= 0:
                n, item, start = pool.pop(at)
                pieces.append((item, start, n))
            else:  # cut the shortest remainder
                n, item, start = pool.pop(0)
                pieces.append((item, start, gap))
                rest = (n - gap, item, start + gap)
                pool.insert(bisect_right(pool, rest), rest)
                n = gap
            gap -= n
        total -= tier
        full.append((tier, pieces))
    return full, [(item, start, n) for n, item, start in pool]


_FIELDS = [("start", "bigint"), ("length", "bigint"), ("ids_crc32", "bigint"), ("doc_tokens", "bigint"),
           ("sequence_id", "bigint"), ("offset", "bigint"), ("sequence_length", "int"), ("step", "bigint"),
           ("ids", "array<int>")]


def _pack(tokenizer: str, end_id: int, tiers: tuple, step_tokens: int, with_ids: bool):
    def run(batches):
        encoder, part = worker_encoder(tokenizer), TaskContext.get().partitionId() << 32
        sequences, made, left = 0, dict.fromkeys(tiers, 0), []

        def rows(keys, items, packed):
            """Rows of packed sequences; an item is (key index, start, ids, tokens of its document)."""
            nonlocal sequences
            out = {name: [] for name, _ in _FIELDS if with_ids or name != "ids"}
            which = []
            for tier, pieces in packed:
                step = (made[tier] * tier // step_tokens) * len(tiers) + tiers.index(tier)
                made[tier] += 1
                offset = 0
                for item, start, n in pieces:
                    key, base, ids, tokens = items[item]
                    own = ids[start:start + n]
                    which.append(key)
                    for name, value in (("start", base + start), ("length", n), ("ids_crc32", zlib.crc32(own)),
                                        ("doc_tokens", tokens), ("sequence_id", part + sequences),
                                        ("offset", offset), ("sequence_length", tier), ("step", part + step)):
                        out[name].append(value)
                    if with_ids:
                        out["ids"].append(own.astype(np.int32))
                    offset += n
                sequences += 1
            kinds = {"int": pa.int32(), "bigint": pa.int64(), "array<int>": pa.list_(pa.int32())}
            arrays = [pa.array(out[name], kinds[kind]) for name, kind in _FIELDS if name in out]
            return pa.RecordBatch.from_arrays([keys.take(pa.array(which, pa.int64())), *arrays],
                                              names=["doc_id", *out])

        for batch in slices(batches, "text", ENCODE_BYTES):
            ids, at = with_end(*encoder.encode(batch.column("text")), end_id)
            ids = ids.astype("<u4")
            n_left = len(left)
            keys = pa.concat_arrays([batch.column("doc_id"), *(x[0] for x in left)])
            items = [(i, 0, ids[a:b], int(b - a)) for i, (a, b) in enumerate(zip(at[:-1], at[1:]))]
            items += [(batch.num_rows + i, *left[i][1:]) for i in range(n_left)]
            packed, rest = pack_tiers([len(x[2]) for x in items], tiers)
            yield rows(keys, items, packed)
            left = [(keys.slice(items[i][0], 1), items[i][1] + start, items[i][2][start:start + n].copy(), items[i][3])
                    for i, start, n in rest]
        if left:  # the task's last sequence is the only one with padding
            keys = pa.concat_arrays([x[0] for x in left])
            items = [(i, *x[1:]) for i, x in enumerate(left)]
            yield rows(keys, items, [(tiers[-1], [(i, 0, len(x[2])) for i, x in enumerate(items)])])
    return run


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text",
                   tiers: tuple = TIERS, step_tokens: int = 1 << 19, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document in a sequence.

    ``start`` counts the document's ids before the piece, ``offset`` those of the sequence.
    ``sequence_length`` is the sequence's tier and ``step`` the group of sequences of one
    tier, of ``step_tokens`` tokens, that a training step takes.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    fields = [f"doc_id {rows.schema['doc_id'].dataType.simpleString()}",
              *(f"{name} {kind}" for name, kind in _FIELDS if with_ids or name != "ids")]
    return rows.mapInArrow(_pack(definition, end_id, tuple(sorted(tiers)), step_tokens, with_ids), ", ".join(fields))
