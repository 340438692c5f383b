r"""Importance resampling: draw the documents whose word sequences look like those of a target.

Every run of one to three words is a feature, hashed into a bucket by its
CRC-32. A bucket gains by how much likelier the target is to use it than the
corpus; a document's weight is the sum over its features, and random numbers
from its id turn weights into a draw without replacement.

A CRC is linear: it is the exclusive or of one contribution for each byte, which
depends only on the byte and its distance from the end, and of one constant for
each length. So the hashes of all features of many texts are looked up in a
small table and combined at once. Runs that end in the same word share these
lookups. Features longer than the table are folded block by block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.llm.tables import stored, table, with_running_total

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 5
SEED = 42
#: Distances from the end of a feature for which the table has contributions.
DISTANCES = 128
#: Bytes of text hashed at a time, so that the working arrays stay in the processor's cache.
BLOCK = 1 << 16
SPACE = ord(" ")
#: Every byte of a word in lower case; a space for all others.
WORD_BYTES = np.array([b if b > 127 or chr(b).isalnum() else SPACE for b in bytes(range(256)).lower()], np.uint8)


@lru_cache(maxsize=1)
def contributions() -> np.ndarray:
    """What a byte adds to a CRC-32, by 256 * its distance from the end + its value."""
    last = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    rows = [last]
    while len(rows) < DISTANCES:  # one more zero byte behind it
        rows.append(last[rows[-1] & 0xFF] ^ (rows[-1] >> 8))
    return np.concatenate(rows)


@lru_cache(maxsize=1)
def length_constants() -> np.ndarray:
    """The CRC-32 of as many zero bytes, by length."""
    return np.array([zlib.crc32(bytes(n)) for n in range(DISTANCES + 1)], np.uint32)


def behind_block(state: np.ndarray) -> np.ndarray:
    """What sums of contributions become when ``DISTANCES`` more bytes follow."""
    table = contributions()
    return np.bitwise_xor.reduce([table[256 * (DISTANCES - 1 - i) + (state >> 8 * i & 0xFF)] for i in range(4)])


def sums(coded: np.ndarray, start: np.ndarray, stop: np.ndarray, *cuts: np.ndarray) -> np.ndarray:
    """Combined contributions of the parts of many spans, none longer than the table; one row per part.

    ``coded`` holds every byte less 256 times its position, so that 256 times
    the position of the last byte makes it a place in the table. The parts begin at ``start`` and
    at each of ``cuts``; where two of these are equal, the sum means nothing.
    """
    size = stop - start
    begin = np.cumsum(size) - size
    at = np.arange(size.sum()) + np.repeat(start - begin, size)
    place = coded[at] + np.repeat(256 * (stop - 1), size)
    parts = np.stack([begin, *(begin + cut - start for cut in cuts)], 1)
    found = np.bitwise_xor.reduceat(contributions()[place], parts.ravel())
    return found.reshape(parts.shape).T


def long_crcs(coded: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The CRC-32 of spans of any length, folded in blocks of the table's size behind a shorter first one."""
    size = (stop - start - 1) % DISTANCES + 1
    at = start + size
    state = ~(sums(coded, start, at)[0] ^ length_constants()[size])
    while len(more := np.flatnonzero(at < stop)):
        state[more] = behind_block(state[more]) ^ sums(coded, at[more], at[more] + DISTANCES)[0]
        at[more] += DISTANCES
    return ~state


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words begin and end in bytes that ``WORD_BYTES`` has mapped; the last byte must be a space."""
    edges = np.flatnonzero(np.diff(data != SPACE, prepend=False))
    return edges[::2], edges[1::2]


def feature_crcs(data: np.ndarray, start: np.ndarray, stop: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """CRC-32 of the one, two and three words that end in each word, and which of these exist.

    ``first`` is the number of the first word in the same text.
    """
    n, size = np.arange(len(start)), stop - start
    keep = data != SPACE
    keep[stop] = True  # one space behind each word
    data = data[keep]
    coded = data - 256 * np.arange(len(data))
    stop = np.cumsum(size + 1) - 1
    start = stop - size
    begin = [start[np.maximum(n - back, first)] for back in range(3)]
    exists = np.stack([n - back >= first for back in range(3)])
    crcs = np.zeros(exists.shape, np.uint32)
    near = stop - begin[2] <= DISTANCES
    if near.any():
        one, two, three = (b[near] for b in begin)
        parts = sums(coded, three, stop[near], two, one)
        lengths = length_constants()
        crcs[0, near] = found = parts[2]
        crcs[1, near] = found = found ^ parts[1]
        crcs[2, near] = found ^ parts[0]
        for i in range(3):
            crcs[i, near] ^= lengths[stop[near] - begin[i][near]]
    if not near.all():
        for i in range(3):
            far = np.flatnonzero(~near & exists[i])
            if len(far):
                crcs[i, far] = long_crcs(coded, begin[i][far], stop[far])
    return crcs, exists


def feature_buckets(texts: list[bytes | None], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of (number of the text of each word, buckets of the features that end in it, which of them exist)."""

    def hashed(data: np.ndarray, start: np.ndarray, stop: np.ndarray, rows: np.ndarray, known: int = 0):
        first = np.maximum.accumulate(np.where(np.diff(rows, prepend=-1) != 0, np.arange(len(rows)), 0))
        crcs, exists = feature_crcs(data, start, stop, first)
        return rows[known:], (crcs % np.uint32(buckets))[:, known:], exists[:, known:]

    def short(some: list[tuple[int, bytes]]):
        data = WORD_BYTES[np.frombuffer(b" ".join([text for _, text in some] + [b""]), np.uint8)]
        start, stop = word_spans(data)
        ends = np.cumsum([len(text) + 1 for _, text in some])
        return hashed(data, start, stop, np.array([row for row, _ in some])[np.searchsorted(ends, start, side="right")])

    def long(row: int, text: bytes):
        at, known, size = 0, 0, BLOCK
        while at < len(text):
            data = WORD_BYTES[np.frombuffer(text[at : at + size] + b" ", np.uint8)]
            start, stop = word_spans(data)
            after = len(text)
            if at + size < len(text):  # the last word may go on, and the two before it begin further features
                if len(start) < 4:
                    size *= 2
                    continue
                start, stop = start[:-1], stop[:-1]
                after = at + int(start[-2])
            if len(start):
                yield hashed(data[: stop[-1] + 1], start, stop, np.full(len(start), row), known)
            at, known, size = after, 2, BLOCK

    some: list[tuple[int, bytes]] = []
    held = 0
    for row, text in enumerate(texts):
        if text and len(text) > BLOCK:
            yield from long(row, text)
        elif text:
            some.append((row, text))
            held += len(text)
            if held > BLOCK:
                yield short(some)
                some, held = [], 0
    if some:
        yield short(some)


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, found, exists in feature_buckets(batch.column(0).to_pylist(), buckets):
                counts += np.bincount(found[exists], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    rows = docs.select(F.col("text").cast("binary")).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows.collect():  # at most ``buckets`` rows
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which the logarithm of each bucket's share is larger in the target, with one more feature in every bucket."""
    n, s, t = len(corpus), corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def weighted(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight of every row."""
    schema = T.StructType([docs.schema["doc_id"]]).add("n_words", "long").add("n_features", "long").add("weight", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weight = np.zeros((3, batch.num_rows), np.int64)
            for rows, found, exists in feature_buckets(batch.column(1).to_pylist(), len(gains)):
                start = np.flatnonzero(np.diff(rows, prepend=-1))
                row = rows[start]
                words[row] += np.diff(np.append(start, len(rows)))
                features[row] += np.add.reduceat(exists.sum(0), start)
                weight[row] += np.add.reduceat(np.where(exists, gains[found], 0).sum(0), start)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (words, features, weight))], names=schema.names)

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, schema)


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED, min_words: int = MIN_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents that have ``min_words`` words, those like ``target`` likelier.

    Both tables have a column ``text``. Words are letters, digits and everything
    beyond ASCII, with A-Z in lower case. Returns for every row of ``docs``:
    doc_id, n_features, weight, score and rank, which is null if it isn't
    drawn. Null texts have no features; a null id draws like an empty one.
    Rows with equal ids draw the same random number. Ties go to the smaller id.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(2.0**32)
    scores = stored(weighted(docs, gains).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "scores")
    able = F.col("n_words") >= min_words
    drawn = scores.where(able).count() * percent // 100
    ordered = with_running_total(scores.orderBy(F.desc(able), F.desc("score"), "doc_id"), [], None, "before")
    rank = F.when(able & (F.col("before") < drawn), F.col("before") + 1)
    return ordered.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw the documents whose wording is most like the texts of ``benchmark``."""
    return resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
