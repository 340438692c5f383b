"""Line deduplication, importance resampling and fill-in-the-middle against plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tradelens.llm import fill_in_middle, line_dedup, resampling
from tradelens.llm.tables import table

SPACES = " \t\n\r\x0b\x0c"
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def draws(text):
    digest = sha(text)
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def texts_of(rows):
    """Made-up texts for the test: lines shared by few and by many, in odd spellings."""
    rng = random.Random(5)
    common = [f"Line {i}: all rights reserved, and the ÄÖÜ of it" + "!" * (i % 3) for i in range(30)] + ["é" * 39, "é" * 40, "short"]
    texts = [None, "", "\n", "\n\n a \n", "x" * 50, "<P>tagged</P>\nline"]
    for i in range(rows):
        lines = [rng.choice(["", " ", "\t"]) + (x.upper() if rng.random() < 0.1 and x.isascii() else x) for x in rng.choices(common, k=rng.randrange(12))]
        texts.append("\n".join([*lines, f"own line {i} " * rng.randrange(6)]) + rng.choice(["", "\n", "\r\n"]))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = list(enumerate(texts_of(400)))
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(5).checkpoint()


def test_common_lines_stay_in_the_largest_document(spark, docs):
    texts = dict(docs.collect())
    key = lambda line: line.strip(SPACES).translate(ASCII_LOWER)
    owners = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            owners[key(line)].add(i)
    common = {k: max(v) for k, v in owners.items() if len(k) >= 40 and len(v) >= 5}
    assert len(common) > 20
    want = {i: "\n".join(line for line in (text or "").split("\n") if common.get(key(line), i) == i) for i, text in texts.items()}
    assert dict(line_dedup.without_repeated_lines(docs).collect()) == want


def test_a_line_may_run_through_many_batches(spark):
    hot, rare = "a line that nearly every document of the table has", "a line that only some documents of the table have"
    rows = [(i, f"{hot}\nown {i}\n{hot}" if i % 20 else f"{rare}\n{hot}") for i in range(3000)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = dict(line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == {i: (t if i == 2999 else "" if i == 0 or not i % 20 and i < 2980 else rare if i == 2980 else f"own {i}") for i, t in rows}


def test_rows_with_one_id_are_one_document_for_their_lines(spark):
    line = "this sentence is long enough to be compared at all"
    rows = [("b", line), ("b", f"{line}\nb"), *[(None, line)] * 9, ("a", line), ("a", "x")]
    df = spark.createDataFrame(rows, "doc_id string, text string")
    assert line_dedup.keep_bitmaps(df).count() == 0  # three documents: a, b and null
    got = line_dedup.without_repeated_lines(df, min_documents=3).collect()
    assert sorted((r.doc_id or "", r.text) for r in got) == sorted([*[("", "")] * 9, ("a", ""), ("a", "x"), ("b", line), ("b", f"{line}\nb")])


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def word_runs(text):
    words = WORD.findall((text or "").translate(ASCII_LOWER))
    return len(words), [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("text", ["Hello, World!! x", "a" * 1000 + " b", "ß" * 500 + "-é " * 9 + "z" * 127, "word " * 40_000, "日本" * 60_000 + " ab c", "a b " + "y" * 70_000 + " c d " * 9])
def test_hashes_of_word_runs(text):
    got = np.zeros(97, int)
    for _, found, exists in resampling.feature_buckets([text.encode()], 97):
        got += np.bincount(found[exists], minlength=97)
    want = np.bincount([zlib.crc32(run.encode()) % 97 for run in word_runs(text)[1]], minlength=97)
    assert (got == want).all()


def test_resampling_equals_the_formula(spark, docs):
    target = spark.createDataFrame([("Rights and lines reserved, own line 7",), (None,)], "text string")
    buckets, texts = 500, dict(docs.collect())
    runs = {i: word_runs(text) for i, text in texts.items()}
    count = lambda some: np.bincount([zlib.crc32(run.encode()) % buckets for run in some], minlength=buckets).tolist()
    s, t = count([r for _, found in runs.values() for r in found]), count(word_runs(target.first().text)[1])
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets)))) for a, b in zip(s, t, strict=True)]
    want = {}
    for i, (_, found) in runs.items():
        weight = sum(gain[zlib.crc32(run.encode()) % buckets] for run in found)
        want[i] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((draws(f"42:{i}")[0] + 0.5) / 2**32))))
    able = sorted((i for i in texts if runs[i][0] >= 20), key=lambda i: (-want[i][2], i))
    ranks = {i: n + 1 for n, i in enumerate(able[: 20 * len(able) // 100])}
    got = {r.doc_id: tuple(r)[1:] for r in resampling.resample(docs, target, percent=20, buckets=buckets).collect()}
    assert len(ranks) > 30 and got == {i: (*want[i], ranks.get(i)) for i in texts}


def test_middles_equal_plain_cuts(docs):
    texts = {i: text or "" for i, text in docs.collect()}
    rows = fill_in_middle.taken_apart(fill_in_middle.fill_in_middle(docs)).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text, (a, b, _, order) = texts[r.doc_id], draws(f"7:{r.doc_id}")
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        assert r.n == len(lines)
        if not text or re.search("<[PSM]>", text):
            assert (r.form, r.output, r.prefix) == ("plain", text, None)
            continue
        a, b = sorted((a % (r.n + 1), b % (r.n + 1)))
        prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
        assert r.output == (f"<S>{suffix}<P>{prefix}<M>{middle}" if order % 100 < 50 else f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (r.prefix, r.middle, r.suffix) == (prefix, middle, suffix)


def test_middles_of_texts_with_very_many_lines(spark):
    df = spark.createDataFrame([(i, "a\n" * 300_000 + "$1 \\ end") for i in range(4)], "doc_id long, text string")
    rows = fill_in_middle.taken_apart(fill_in_middle.fill_in_middle(df)).selectExpr("n", "md5(concat(prefix, middle, suffix)) as digest").collect()
    assert {tuple(r) for r in rows} == {(300_001, hashlib.md5(("a\n" * 300_000 + "$1 \\ end").encode()).hexdigest())}
    assert fill_in_middle.fill_in_middle(df, percent=0).where("form != 'plain'").count() == 0


def test_digests_of_the_tables(spark, sf001):
    texts = dict(table(spark, sf001, "documents").select("doc_id", "text").collect())
    for r in fill_in_middle.example_digests(spark, sf001).collect():
        assert r.restored_sha256 == sha(texts[r.doc_id])
    for r in line_dedup.document_line_digests(spark, sf001).collect():
        assert r.n_lines == texts[r.doc_id].count("\n") + 1
        assert r.n_dropped or r.kept_sha256 == sha(texts[r.doc_id])
    ranks = sorted(r.rank for r in resampling.benchmark_like_documents(spark, sf001).collect() if r.rank)
    assert ranks == list(range(1, len(ranks) + 1)) and ranks
