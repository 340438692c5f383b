"""Codec, packing and sharding against the tokenizers library and plain checks."""

import hashlib
import os
import random
import zlib
from urllib.parse import urlparse

import numpy as np
import pytest
from tokenizers import Tokenizer

from tradelens.llm import bpe, packing, sharding
from tradelens.llm.tables import stored, stored_result, with_running_total

ODD_TEXTS = [
    None, "", " ", "a\x1cb !\x1c! x\x1f", "it's IT'S don't", "x\x85y\xa0z q᠎w​k﻿", "ΣΑΣ İstanbul ŉ ß ẞ µ",
    "<|endoftext|>a<|startoftext|>b <|ENDOFTEXT|>", "é ́á̖ 가", "１２３ ⅷ ½ ٣", "😀👨‍👩‍👧", "a" * 5000, "thethethe" * 900, "the<in>" * 50,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER))


def docs_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_digests_equal_the_library(spark, library):
    rng = random.Random(1)
    texts = [*ODD_TEXTS, *("".join(rng.choice("etaoinshrdéß") for _ in range(n)) for n in (7, 40, 3000, 9000))]
    got = {r.doc_id: r for r in bpe.round_trip_digests(docs_of(spark, texts)).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_ids_and_texts_as_columns(spark, library):
    docs = docs_of(spark, ["Hello there", None]).selectExpr("doc_id", "text", "'x' as ids")
    rows = bpe.decode_ids(bpe.encode_texts(docs)).orderBy("doc_id").collect()
    assert rows[0].ids == library.encode("Hello there", add_special_tokens=False).ids
    assert rows[0].decoded == library.decode(rows[0].ids, skip_special_tokens=False)
    assert rows[1].ids == [] and rows[1].decoded == ""


def test_long_pieces_are_emitted_in_windows(library):
    encoder = bpe.encoder(bpe.DEFAULT_TOKENIZER)
    text = "".join(random.Random(3).choice("abcdefghij") for _ in range(20 * encoder.lookahead))
    assert encoder.piece(text.encode()) == library.encode(text, add_special_tokens=False).ids


def test_lookahead_of_a_small_merge_list():
    # "ab" can be prevented by "bc", which "cd" can prevent: four letters, and one to see the end.
    assert bpe.sufficient_lookahead([("c", "d"), ("b", "c"), ("a", "b")], "") == 5
    with pytest.raises(ValueError):
        bpe.sufficient_lookahead([("a", "bc"), ("ab", "c")], "")


@pytest.mark.parametrize("seed", range(6))
def test_packing_plan_places_each_piece_once(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 100, 4096])
    lengths = [min(capacity, max(1, int(rng.lognormvariate(np.log(capacity / 6), 1)))) for _ in range(5000)]
    histogram = {n: lengths.count(n) for n in set(lengths)}
    plan = packing.plan_packing(histogram, capacity)
    keys, sequences = plan[:, 0] << 48 | plan[:, 1], {}
    for n, count in histogram.items():
        for nth in range(count):
            _, first, sequence, offset = plan[np.searchsorted(keys, n << 48 | nth, side="right") - 1]
            sequences.setdefault(int(sequence + nth - first), []).append((int(offset), n))
    for pieces in sequences.values():
        at = 0
        for offset, n in sorted(pieces):
            assert offset == at
            at += n
        assert at <= capacity
    assert len(sequences) <= 1.05 * sum(lengths) / capacity + 2


def test_few_large_pieces_are_packed_by_groups_too(monkeypatch):
    solved = []
    solve = packing.configurations
    monkeypatch.setattr(packing, "configurations", lambda *some: solved.append(some) or solve(*some))
    for lengths in ([60, 60, 50, 50, 40, 40, 40, 30, 30, 20], [70], [100, 100, 3]):
        plan = packing.plan_packing({n: lengths.count(n) for n in lengths}, 100)
        ends = {}
        for n, first, sequence, offset in plan.tolist():
            last = min([f for m, f, _, _ in plan.tolist() if m == n and f > first], default=lengths.count(n))
            for nth in range(first, last):
                ends.setdefault(sequence + nth - first, []).append((offset, offset + n))
        assert sorted(b - a for spans in ends.values() for a, b in spans) == sorted(lengths)
        assert all(max(b for _, b in spans) == sum(b - a for a, b in spans) <= 100 for spans in ends.values())
        assert len(ends) <= sum(lengths) / 100 + 1.5
    assert len(solved) == 3


def test_packed_documents(spark, library):
    texts = ["word " * n for n in (1, 5000, 4095, 4096, 9000)] + [None, "", "a b"]
    rows = packing.pack_documents(docs_of(spark, texts)).collect()
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in mine] == list(range(0, len(ids), 4096))
        assert [r.ids_crc32 for r in mine] == [zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in mine]
    assert packing.pack_documents(docs_of(spark, texts).limit(0)).count() == 0


def test_sequences_decode_to_their_documents(spark, library):
    texts = ["", "one word", "a line\nand the house, the water and 17 lights " * 700, None, "Größe und Straße", "last " * 50]
    packed = packing.pack_documents(docs_of(spark, texts), with_ids=True).checkpoint()
    sequences = packing.training_sequences(packed).collect()
    assert max(len(r.ids) for r in sequences) <= packing.CAPACITY
    found = {}
    by_place = {(r.sequence_id, r.offset): r for r in packed.collect()}
    for r in sequences:
        at = 0
        for doc_id in r.doc_ids:
            piece = by_place[r.sequence_id, at]
            assert piece.doc_id == doc_id
            found.setdefault(doc_id, {})[piece.piece] = r.ids[at : at + piece.length]
            at += piece.length
        assert at == len(r.ids)
    for i, text in enumerate(texts):
        ids = [x for _, part in sorted(found[i].items()) for x in part]
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, packing.END_OF_TEXT]
        if (text or "").isascii():  # others are spelled in bytes
            # This vocabulary is lower-case and marks the ends of words, not the white space between them.
            letters = library.decode(ids[:-1], skip_special_tokens=False).replace(" ", "").replace("</w>", "")
            assert letters == "".join((text or "").lower().split())


def test_only_the_result_stays_stored(spark):
    steps = []

    def build():
        steps.append(stored(spark.range(10), "step"))
        return steps[0].where("id > 3")

    result = stored_result(spark, build, "result")
    assert sorted(r.id for r in result.collect()) == list(range(4, 10))
    gone = steps[0].inputFiles()
    assert gone and not any(os.path.exists(urlparse(f).path) for f in gone)
    assert all(os.path.exists(urlparse(f).path) for f in result.inputFiles())


@pytest.mark.parametrize("copies", [[3, 2, 2], [90, 40, 2], [200]])
def test_shards_are_even_and_keep_copies_together(spark, copies):
    texts = [f"copy {i}" for i, n in enumerate(copies) for _ in range(n)] + [f"single {i}" for i in range(60)] + [None, ""]
    rows = sharding.shard_documents(docs_of(spark, texts), shards=7).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    by_shard = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    sizes = [len(v) for v in by_shard.values()]
    assert max(sizes) - min(sizes) <= 1 and all(v == list(range(len(v))) for v in by_shard.values())
    for i, n in enumerate(copies):
        used = {r.shard for r in rows if texts[r.doc_id] == f"copy {i}"}
        # A small group stays whole; one larger than a shard takes few more than it needs.
        assert len(used) == 1 if n <= 3 else len(used) <= -(-n // min(sizes)) + 2


def test_no_documents_no_shards(spark):
    assert sharding.shard_documents(docs_of(spark, ["a"]).limit(0)).count() == 0


def test_running_totals_with_null_and_hot_keys(spark):
    rows = [(None if i % 3 == 0 else "hot" if i % 3 == 1 else f"k{i}", i % 4) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, w long").repartition(5)
    out = with_running_total(df, ["k"], "w", "before", whole="all").collect()
    for key in {r.k for r in out}:
        mine = sorted((r.before, r.w) for r in out if r.k == key)
        total = 0
        for before, w in sorted(mine):
            assert before == total
            total += w
        assert {r["all"] for r in out if r.k == key} == {total}
