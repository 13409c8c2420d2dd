"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for these tests; some are odd on purpose: null, empty, repeated,
without words, very long, in several scripts.
"""

import collections
import itertools
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from balancekeeper.llm import (digest_index, jobs, mixing, near_copies, packing, repeated_bytes, repeated_passages,
                               shards, token_files, toxicity, vector_links)
from balancekeeper.llm.tokens import Encoder, tokenizer_file
from balancekeeper.runtime import job_dir

SCHEMA = "doc_id long, text string, source string, digest string"


def words(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdeioué") for _ in range(r.randint(2, 7))) for _ in range(n))


def texts():
    base = words(1, 120)
    parts = base.split()
    edited = " ".join(parts[:60] + ["other"] + parts[61:])
    line = words(2, 30)
    return [base, base, edited, base + "\n" + line, None, "", "", " \n ", "one", "one two", "x" * 5000, "x" * 49,
            line + "\n" + words(3, 40), words(4, 40) + "\n" + line, "été 中文 🙂 " * 30, words(5, 6000), "a  b \x01 <|endoftext|>"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 3, t, f"s{i % 3}" if i % 4 else None, "clash") for i, t in enumerate(texts())],
                                 SCHEMA).repartition(3).cache()


def test_repeated_bytes_match_brute_force(docs):
    got = {r.doc_id: r for r in repeated_bytes.drop_repeated_bytes(docs).collect()}
    seen = set()
    for i, text in enumerate(texts()):
        raw = (text or "").encode()
        own = [raw[k:k + 50] for k in range(len(raw) - 49)]
        gone = bytearray(len(raw))
        for k, string in enumerate(own):
            if string in seen:
                gone[k:k + 50] = b"\1" * 50
        seen.update(own)
        row = got[i * 3]
        assert bytes(row.kept) == bytes(c for c, g in zip(raw, gone) if not g)
        assert row.n_bytes == len(raw) and sum(s.end - s.start for s in row.removed) == sum(gone)


@pytest.mark.parametrize("rows", [1, 7, 10000])
def test_runs_match_however_they_are_cut_into_batches(rows):
    """Few buckets, identifiers and documents, so that groups cross the batches in every way."""
    pick = random.Random(rows)
    runs = sorted((pick.randrange(6), pick.randrange(4), pick.randrange(4), i) for i in range(300))
    runs += [(9, 1, 3, 300), (9, 1, 3, 301), (9, 2, 3, 302)]
    first, held = {}, collections.defaultdict(set)
    for gram, mark, doc, _ in runs:
        if first.setdefault((gram, mark), doc) == doc:
            held[gram].add(doc)
    expected = {(i, first[gram, mark] == doc) for gram, mark, doc, i in runs
                if first[gram, mark] != doc or len(held[gram]) > 1}

    def batch(part):
        gram, mark, doc, low = zip(*part)
        return pa.RecordBatch.from_arrays([pa.array(doc), pa.array([x * 256 + 1 for x in low]), pa.array(gram), pa.array(mark)],
                                          names=["key", "place", "gram", "mark"])
    got = [(r["low"], r["open"]) for out in repeated_bytes._match_runs(batch(runs[i:i + rows]) for i in range(0, len(runs), rows))
           for r in out.to_pylist()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_strings_whose_identifiers_share_32_bits_stay(spark):
    """Both texts begin with one phrase; the upper halves of their 64-bit identifiers are equal."""
    pair = ["gpuxb oebeuyppx fnufjhmhhmlmjbvsxapbgyisfunznoxdfv", "gpuxb oebeuyppx fnuffsgwvinoxebaxfqzfktozkhirnmkqo"]
    marks = [int(repeated_bytes.window_runs(np.frombuffer(t.encode(), np.uint8), np.array([0, 50]))[4][0]) for t in pair]
    assert marks[0] != marks[1] and marks[0] >> 32 == marks[1] >> 32
    rows = spark.createDataFrame(list(enumerate(pair)), "doc_id long, text string")
    got = {r.doc_id: r.kept.decode() for r in repeated_bytes.drop_repeated_bytes(rows).collect()}
    assert got == dict(enumerate(pair))


def near_classes(all_texts):
    """The first text of each text's class, by comparing all pairs."""
    def bag(text):
        own = (text or "").split()
        return collections.Counter(tuple(own[k:k + 5]) for k in range(max(len(own) - 4, 1))) if own else None
    bags = [bag(t) for t in all_texts]
    root = list(range(len(all_texts)))
    for b, y in enumerate(bags):
        for a, x in enumerate(bags[:b]):
            same = (all_texts[a] or "") == (all_texts[b] or "")
            if same or x and y and sum((x & y).values()) >= 0.8 * sum((x | y).values()):
                root = [root[a] if r == root[b] else r for r in root]
    first = {r: min(i for i, s in enumerate(root) if s == r) for r in root}
    return [first[r] for r in root]


def test_near_copy_classes_match_brute_force(docs):
    got = {r.doc_id: r.class_id for r in near_copies.near_copies(docs).collect()}
    assert got == {i * 3: first * 3 for i, first in enumerate(near_classes(texts()))}


@pytest.mark.parametrize("block", [near_copies.BLOCK_SHINGLES, 700])
def test_groups_of_several_near_copy_classes(spark, monkeypatch, block):
    """Variants of one text, many just below the threshold, in one block and in several."""
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", block)
    r = random.Random(7)
    base, variants = words(8, 150).split(), []
    for _ in range(90):
        own = list(r.choice(variants[-8:])[:150] if variants and r.random() < 0.6 else base)
        for place in r.sample(range(150), r.randint(1, 5)):
            own[place] = f"edit{r.random()}"
        variants.append(own)
    variants = [" ".join(v) for v in variants]
    expected = near_classes(variants)
    assert 10 < len(set(expected)) < 80
    got = near_copies.near_copies(spark.createDataFrame(list(enumerate(variants)), "doc_id long, text string"))
    assert {x.doc_id: x.class_id for x in got.collect()} == dict(enumerate(expected))


def test_a_cell_yields_fewer_links_than_classes():
    base = words(9, 100)
    n = 40
    cells = pa.RecordBatch.from_pydict({
        "digest": [b"%02d" % i for i in range(n)], "cell": [i // 20 for i in range(n)],
        "component": [b"%02d" % i for i in range(n)], "text": [f"{base} end{i}" for i in range(n)]})
    links = [r for batch in near_copies._links_between_classes(5, 0.8)([cells]) for r in batch.to_pylist()]
    assert len(links) == n - 2 and all((int(r["a"]) < 20) == (int(r["b"]) < 20) for r in links)


def test_signatures_estimate_the_overlap_of_bags():
    r = np.random.default_rng(0)
    keys, a = r.integers(1, 2 ** 40, 300).astype(np.uint64), r.integers(1, 9, 300)
    b = np.where(r.random(300) < 0.6, a, r.integers(1, 9, 300))
    s = near_copies.signatures(np.repeat([0, 1], 300), np.tile(keys, 2), np.concatenate((a, b)), 2, 4096)
    assert abs((s[0] == s[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_vector_links_match_brute_force(spark):
    r = np.random.default_rng(3)
    base = r.normal(size=(12, 24))
    x = np.vstack([base, base[:6] + r.normal(size=(6, 24)) * 0.2, base[:6] + r.normal(size=(6, 24)) * 0.35, base[:2]])
    rows = [(i, v.tolist(), i % 2 if i < 30 else None) for i, v in enumerate(x)]
    rows += [(90, None, 0), (91, [0.0] * 24, 0), (92, [float("nan")] * 24, 0), (93, [1.0, None], 0), (94, base[0].tolist(), None), (95, [], 1)]
    got = {r.vec_id: r for r in vector_links.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2)
    assert near.sum() > len(x)
    assert [got[i].n_links for i in range(len(x))] == (near.sum(1) - 1).tolist()
    reach = np.linalg.matrix_power(near.astype(float), len(x)) > 0
    assert [got[i].component_id for i in range(len(x))] == reach.argmax(1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(90, 96))


def test_vector_links_hold_across_small_tiles(spark, monkeypatch):
    """Chains and groups of similar vectors that are spread over many tiles."""
    monkeypatch.setattr(vector_links, "TILE", 7)
    r = np.random.default_rng(5)
    angle = np.arange(20) * 0.3  # each vector links only with its neighbours
    chain = np.pad(np.stack([np.cos(angle), np.sin(angle)], 1), ((0, 0), (0, 38)))
    x = np.vstack([chain, r.normal(size=(1, 40)) + r.normal(size=(30, 40)) * 0.05, r.normal(size=(30, 40))])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    links = vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    got = {r.vec_id: r for r in links.collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.93
    assert [got[i].n_links for i in range(len(x))] == (near.sum(1) - 1).tolist()
    reach = np.linalg.matrix_power(near.astype(float), len(x)) > 0
    assert [got[i].component_id for i in range(len(x))] == reach.argmax(1).tolist()


def test_similar_vectors_are_counted_in_their_group(spark, monkeypatch):
    """A large group of similar vectors leaves a row for each vector, not for each of its pairs."""
    sizes, write = {}, vector_links.written

    def counted(rows, name):
        table = write(rows, name)
        sizes[name] = table.count()
        return table
    monkeypatch.setattr(vector_links, "written", counted)
    r = np.random.default_rng(6)
    x = r.normal(size=(1, 16)) + r.normal(size=(300, 16)) * 0.02
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    assert {(v.n_links, v.component_id) for v in vector_links.link_vectors(rows).collect()} == {(299, 0)}
    assert max(sizes.values()) <= 300


def test_digest_index_keeps_earlier_batches(spark, docs):
    index = jobs.new_digest_index(spark)
    first, later = docs.filter("doc_id < 12"), docs.filter("doc_id >= 12")
    kept = {r.doc_id for r in digest_index.drop_exact_copies(first, index).collect()}
    assert kept == {3, 6, 9}
    again = spark.createDataFrame([(900, texts()[0], None, None), (901, "new", None, None)], SCHEMA)
    out = digest_index.drop_exact_copies(later.union(again), index)
    assert out.columns == docs.columns
    assert {r.doc_id for r in out.collect()} == {18, 901} | {i * 3 for i in range(7, len(texts()))}


def test_repeated_passages_keep_the_first_place(docs):
    got = {r.doc_id: r for r in repeated_passages.drop_repeated_passages(docs).collect()}
    base, line = texts()[0], words(2, 30)
    assert got[0].text == base and got[3].text == "" and got[9].text == line
    assert got[36].text == words(3, 40) and got[39].text == words(4, 40) + "\n"
    assert [(s.start, s.end) for s in got[36].removed] == [(0, len(line) + 1)]
    assert got[12].text == "" and got[27].text == "one two"


def test_short_sentences_and_those_without_spaces_are_compared(spark):
    rows = ["Released under the MIT license.\n\nfirst", "second\n\nreleased under the  MIT license.",
            "这是没有空格的一段文字。\nthird", "fourth\n这是没有空格的一段文字。", "Version 1.5 is out! So it is.", "so it is."]
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in repeated_passages.drop_repeated_passages(df, least_words=1).collect()}
    assert got == {0: rows[0], 1: "second\n\n", 2: rows[2], 3: "fourth\n", 4: rows[4], 5: ""}
    listed = {r.doc_id: r for r in repeated_passages.drop_repeated_passages(df).collect()}
    assert {k: r.text for k, r in listed.items()} == dict(enumerate(rows)) and not any(r.removed for r in listed.values())
    assert [(s.start, s.end) for s in listed[1].short_repeats] == [(8, len(rows[1]))]


def test_repeated_passages_match_brute_force(spark):
    """Documents drawn from few sentences, so that many repeat in runs of different lengths."""
    pick = random.Random(11)
    pool = [f"{words(i, pick.randint(1, 14))}{pick.choice(['. ', '! ', '.  ', chr(10)])}" for i in range(60)]
    rows = []
    for i in range(60):
        start = pick.randrange(60)
        rows.append((i, "".join(pool[start:start + pick.randint(0, 9)] + [f"own {i}. "] + pick.sample(pool, pick.randint(0, 4)))))
    got = {r.doc_id: r for r in repeated_passages.drop_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()}
    seen, n_removed = set(), 0
    for i, text in rows:
        units, at = [], 0
        for unit in re.findall(r"[^.!\n]*[.!\n]\s*|[^.!\n]+$", text):
            plain = " ".join(unit.lower().split())
            units.append((at, at + len(unit), plain in seen, len(unit.split())))
            seen.add(plain)
            at += len(unit)
        gone, listed = [], []
        for again, run in itertools.groupby(units, key=lambda u: u[2]):
            run = list(run)
            if again:
                (gone if sum(u[3] for u in run) >= 30 else listed).append((run[0][0], run[-1][1]))
        assert [(s.start, s.end) for s in got[i].removed] == gone
        assert [(s.start, s.end) for s in got[i].short_repeats] == listed
        assert got[i].text == "".join(c for k, c in enumerate(text) if not any(a <= k < b for a, b in gone))
        n_removed += len(gone)
    assert n_removed > 10


def test_shards_are_equal_and_gapless(docs):
    rows = shards.shuffle_into_shards(docs, 4).collect()
    by = collections.defaultdict(list)
    for r in rows:
        by[r.shard].append(r.slot)
    assert sorted(map(len, by.values())) == [4, 4, 4, 5]
    assert all(sorted(v) == list(range(len(v))) for v in by.values())
    assert sorted(r.doc_id for r in rows) == [i * 3 for i in range(len(texts()))]
    dealt = shards.communication_matrix(np.array([5, 0, 12]), np.array([6, 6, 5]), 1)
    assert dealt.sum(0).tolist() == [6, 6, 5] and dealt.sum(1).tolist() == [5, 0, 12]


def test_large_populations_are_drawn_from_the_hypergeometric_distribution():
    """With a mean of 1 the numbers are nearly Poisson, far from a rounded normal distribution."""
    draw = np.random.default_rng(4)
    got = np.bincount([shards._hypergeometric(draw, 2 * 10 ** 6, 2 * 10 ** 9 - 2 * 10 ** 6, 1000) for _ in range(20000)],
                      minlength=4) / 20000
    assert np.abs(got[:4] - [0.3677, 0.3681, 0.1840, 0.0613]).max() < 0.015
    assert shards._hypergeometric(draw, 5, 2 * 10 ** 9, 2 * 10 ** 9 + 5) == 5
    dealt = shards.communication_matrix(np.array([10 ** 9, 7, 10 ** 9]), np.array([10 ** 9, 10 ** 9, 7]), 1)
    assert dealt.sum(0).tolist() == [10 ** 9, 10 ** 9, 7] and dealt.sum(1).tolist() == [10 ** 9, 7, 10 ** 9]


def encoded(name, end):
    from tokenizers import Tokenizer
    t = Tokenizer.from_file(tokenizer_file(name))
    return [np.array(t.encode(x or "", add_special_tokens=False).ids + [end], "<u4") for x in texts()]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_are_learnt_without_the_punctuation_behind_them(name):
    from tokenizers import Tokenizer
    with open(tokenizer_file(name), encoding="utf-8") as f:
        definition = f.read()
    encoder, whole = Encoder(definition), Tokenizer.from_str(definition)
    encoder.encode(pa.array(["The house, house. house! house", "A tree, tree. tree! tree"]))
    assert sum("house" in word for word in encoder.known.to_pylist()) == 1
    # Made up for the test: words at which a careless cut would change the ids.
    odd = ["it's", "IT'S,", "they'll've", "a.b,c", "x_y", "end.\nNext,", "x<|endoftext|>y", "<|endoftext|>,", "Aİ,", "cafe\u0301,",
           "\u0958,", "né.", "ß!?", "a1,2", "'sab,", "=\u0338", "a=\u0338,", "ΟΔΟΣ,", "a,\u0301", "", "a\u00a0,", "e.g.,"]
    texts = [" ".join(["So", *odd[i:], *odd[:i]]) for i in range(len(odd))] + [f"So {a} {b}" for a in odd for b in odd]
    ids, at = encoder.encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[at[i]:at[i + 1]].tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_token_files_give_back_every_id(spark, docs):
    path = job_dir(spark, "tokens")
    token_files.write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"), 2)
    start = 0
    rows = sorted(token_files.read_token_files(spark, path).collect())
    for row, ids in zip(rows, encoded("byte_bpe_50k.json", 2), strict=True):
        assert row.start == start and row.ids == ids.tolist()
        start += len(ids)


def test_packing_places_every_id_once(docs):
    pieces = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 1).collect()
    ids = encoded("word_bpe_49k.json", 1)
    parts, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        parts[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4")) and p.length == len(p.ids)
    for i, own in enumerate(ids):
        assert sum((p.ids for p in sorted(parts[i * 3], key=lambda p: p.start)), []) == own.tolist()
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert sum(p.length for p in own) <= own[0].sequence_length <= 2048


def test_mixing_follows_the_weights(spark):
    rows = [(i, "x" * 10, "big" if i % 10 else None, "") for i in range(6000)]
    df = spark.createDataFrame(rows, SCHEMA)
    n = {r.source: r["count"] for r in mixing.mix_sources(df, weights={"big": 1, None: 1}).groupBy("source").count().collect()}
    assert abs(n["big"] - 3000) < 220 and abs(n[None] - 3000) < 220
    assert mixing.mix_sources(df.limit(0)).count() == 0
    assert mixing.mix_sources(df, copy="copy").columns == [*df.columns, "copy"]


def test_toxic_sentences_are_learned_from_document_labels(spark):
    r = random.Random(5)
    rows, labels = [], []
    for i in range(900):
        own, bad = [words(r.random(), 6) + " the house" for _ in range(r.randint(1, 12))], i % 4 == 0
        if bad:
            own.insert(r.randrange(len(own) + 1), f"you {r.choice(['grobble', 'snarfle'])} thing")  # invented insults
        rows.append((i, ". ".join(own), None, None))
        labels.append((i, int(bad)))
    df = spark.createDataFrame(rows + [(2000, None, None, None), (2001, "", None, None)], SCHEMA)
    model = toxicity.train(df.filter("doc_id < 600"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    scored = {x.doc_id: x for x in toxicity.score(df, model).collect()}
    assert sum((scored[i].score >= 0.5) == (i % 4 == 0) for i in range(600, 900)) >= 290
    span = scored[604].offending[0]
    assert b"you " in rows[604][1].encode()[span.start:span.end]
    assert scored[2000].score == scored[2001].score < 0.5
    assert 2000 in {x.doc_id for x in toxicity.drop_toxic(df, model).collect()}


@pytest.mark.parametrize("operator", [
    near_copies.near_copies, repeated_bytes.drop_repeated_bytes, repeated_passages.drop_repeated_passages,
    shards.shuffle_into_shards, near_copies.drop_near_copies,
    lambda d: digest_index.drop_exact_copies(d, jobs.new_digest_index(d.sparkSession)),
    lambda d: packing.pack_documents(d, tokenizer_file("word_bpe_49k.json"), 1)])
def test_empty_tables_and_missing_or_repeated_ids(docs, operator):
    assert operator(docs.limit(0)).count() == 0
    odd = docs.withColumn("doc_id", F.when(F.col("doc_id") > 9, F.col("doc_id") % 2))
    assert operator(odd).count() > 0
