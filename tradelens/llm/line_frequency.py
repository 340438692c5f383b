"""Quality rules with cross-document line frequency.

A line that many documents of one host share is boilerplate. Lines are
normalised and hashed, each hash's distinct documents are counted per host, and
lines above a share of the host's documents no longer count as text. A document of which too little
is left is rejected. Copies of one text count as one document, so that being
copied does not make a text boilerplate.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.tables import arrow_map, stored, table

#: Share of a host's distinct documents that may have a line in common.
MAX_SHARE = 0.05
#: Documents that may share a line on a host of any size; fewer are no sign of boilerplate.
MAX_DOCUMENTS = 4
#: Share of a document's words that must be left without such lines.
MIN_LEFT = 0.2
MIN_WORDS = 10
#: Largest percentage of words in repeated five-word windows.
MAX_REPEATED = 20
WINDOW = 5

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"
DIGITS_AS_ZERO = bytes(ord("0") if chr(b).isdigit() and b < 128 else b for b in range(256))


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in five-word windows that the text has twice or more."""
    if len(words) <= WINDOW:
        return 0
    code = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    n = len(words) - WINDOW + 1
    window = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        window = window * np.uint64(0x9E3779B97F4A7C15) + code[i : i + n]
        window ^= window >> np.uint64(31)
    order = np.argsort(window, kind="stable")
    same = np.diff(window[order]) == 0
    if not same.any():
        return 0
    again = np.zeros(n, np.int64)
    again[order[1:][same]] = again[order[:-1][same]] = 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += again
    edges[WINDOW : WINDOW + n] -= again
    return int((np.cumsum(edges[:-1]) > 0).sum())


def normal_lines(text: str) -> list[list[bytes]]:
    """The words of every line, in lower case and with 0 for each digit."""
    return [line.split() for line in text.lower().encode().translate(DIGITS_AS_ZERO).split(b"\n")]


def line_hash(words: list[bytes]) -> int:
    return xxhash.xxh3_64_intdigest(b" ".join(words)) - (1 << 63)


def without_lines(text: str | None, hashes: list[int] | None) -> str | None:
    """``text`` without the lines that have one of these hashes."""
    if not text or not hashes:
        return text
    gone = set(hashes)
    return "\n".join(line for line, words in zip(text.split("\n"), normal_lines(text), strict=True) if not words or line_hash(words) not in gone)


def line_statistics(text: str | None) -> tuple[tuple[int, ...], list[int], list[int]]:
    """Counts of one text, and the hashes and word counts of its distinct normalised lines."""
    text = text or ""
    data = text.encode()
    words = data.split()  # at ASCII white space
    filled = [line for line in data.split(b"\n") if line and not line.isspace()]
    counts = (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(filled) - len(set(filled)),
        repeated_words(words),
    )
    lines = Counter()
    for parts in normal_lines(text):
        if parts:
            lines[line_hash(parts)] += len(parts)
    return counts, list(lines), list(lines.values())


def judge_documents(docs: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS, min_left: float = MIN_LEFT, max_share: float = MAX_SHARE, with_text: bool = False) -> DataFrame:
    """Judge every document by its own text and by the lines it shares with others of its host.

    Returns one row per row of ``docs``: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, kept and text_key (MD5 of the
    text). Null texts have no words and fail; documents without host share one.
    A line is boilerplate if more than ``max_documents`` distinct documents of
    the host have it, and more than ``max_share`` of them. ``with_text`` adds
    the column text: each text without such lines.
    """
    source = docs.select("doc_id", F.md5("text").alias("text_key"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = ["text"] if with_text else []
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, hashes, sizes = zip(*(line_statistics(t.as_py()) for t in batch.column(3)), strict=True)
        columns = [pa.array(c, pa.int64()) for c in zip(*counts, strict=True)]
        return pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(3)), *columns, pa.array(hashes, pa.list_(pa.int64())), pa.array(sizes, pa.list_(pa.int32())), *([batch.column(3)] if with_text else [])], names=["doc_id", "text_key", "host", *names, "lines", "line_words", *texts])

    found = arrow_map(source, run, f"doc_id {kind}, text_key string, host string, {', '.join(f'{n} long' for n in names)}, lines array<long>, line_words array<int>{', text string' * with_text}")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "line-statistics")

    once = found.groupBy("host", "text_key").agg(F.min("row").alias("row"))
    lines = found.select("row", "host", F.explode(F.arrays_zip("lines", "line_words")).alias("l")).select("row", "host", F.col("l.lines").alias("line"), F.col("l.line_words").alias("words"))
    frequent = lines.join(once.select("row"), "row", "left_semi").groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > max_documents)
    sizes = once.groupBy("host").agg(F.count("*").alias("documents"))
    frequent = frequent.join(sizes, "host").where(F.col("n") > max_share * F.col("documents")).select("host", "line")
    lost = lines.join(frequent, ["host", "line"]).groupBy("row").agg(F.sum("words").alias("lost"), *([F.collect_list("line").alias("gone")] if with_text else []))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    more = ["text", "gone"] if with_text else []
    judged = found.drop("lines", "line_words").join(lost, "row", "left").select("doc_id", *names, failed.alias("base_failed"), (~failed & (left >= min_left * F.col("n_words"))).alias("kept"), "text_key", *more)
    if not with_text:
        return judged

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        *columns, text, gone = batch.columns
        left = pa.array(map(without_lines, text.to_pylist(), gone.to_pylist()), pa.string())
        return pa.RecordBatch.from_arrays([*columns, left], names=batch.schema.names[:-1])

    return arrow_map(judged, cut, judged.drop("gone").schema)


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all ``documents`` by the quality rules."""
    return judge_documents(table(spark, tables_dir, "documents")).drop("text_key")
