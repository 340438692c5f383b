"""Lines that many documents share, kept in one of them only.

The hashes of all long lines are sorted across the cluster, by hash, then
document (largest id first), then position. In this order the first document of
a line is the one that keeps it, and one pass over the sorted rows finds the
others. A very common line may run through many tasks and batches: whatever a
batch cannot decide at its two ends is settled afterwards, a few rows for each.

The result is a compressed bitmap for each document that loses lines, not its
text; ``without_dropped_lines`` applies it.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.llm.tables import arrow_map, stored, table

#: Characters from which a line is compared, and documents from which it is common.
MIN_CHARS = 40
MIN_DOCUMENTS = 5
#: Two numbers make the 128-bit hash of a line.
HASH = ["high", "low"]


def long_lines(text: bytes, min_chars: int) -> tuple[list[int], list[bytes]]:
    """Positions and hashes of the lines that have ``min_chars`` characters without the white space around them."""
    at, hashes = [], []
    for i, line in enumerate(text.lower().split(b"\n")):  # bytes: only A-Z change, only ASCII white space goes
        line = line.strip()
        if len(line) >= min_chars and (line.isascii() or len(line.decode()) >= min_chars):
            at.append(i)
            hashes.append(xxhash.xxh3_128_digest(line))
    return at, hashes


def hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per long line: doc_id, text_key (a hash of the whole text), position, and the line's hash."""
    source = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary"))
    schema = T.StructType([docs.schema["doc_id"]]).add("text_key", "long").add("position", "integer").add("high", "long").add("low", "long")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [long_lines(text.as_py() or b"", min_chars) for text in batch.column(2)]
        row = pa.array(np.repeat(np.arange(len(found)), [len(at) for at, _ in found]))
        position = np.fromiter((i for at, _ in found for i in at), np.int32, len(row))
        halves = np.frombuffer(b"".join(h for _, hashes in found for h in hashes), "<i8").reshape(-1, 2)
        return pa.RecordBatch.from_arrays([batch.column(0).take(row), batch.column(1).take(row), *map(pa.array, (position, halves[:, 0], halves[:, 1]))], names=schema.names)

    return arrow_map(source, run, schema)


def repeated_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """The rows of ``lines`` that are not in the largest of at least ``min_documents`` documents with that line."""
    order = [*HASH, F.desc("doc_id")]
    ordered = lines.repartitionByRange(*order).sortWithinPartitions(*order, "position")
    schema = T.StructType([*lines.schema.fields]).add("documents", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            if not batch.num_rows:
                continue
            *columns, document = batch.columns
            line = np.stack([c.to_numpy() for c in columns[-2:]])
            document = document.to_numpy()
            new_line = np.append(True, (line[:, 1:] != line[:, :-1]).any(0))
            new_document = new_line | np.append(True, document[1:] != document[:-1])
            run, nth = np.cumsum(new_line) - 1, np.cumsum(new_document)
            starts = np.flatnonzero(new_line)
            first = nth == nth[starts][run]  # rows of the largest document of the line in this batch
            counted = new_document.astype(np.int64)
            counted[0] = before != (*line[:, 0], document[0])  # not if the last batch ended in this document
            before = (*line[:, -1], document[-1])
            documents = np.add.reduceat(counted, starts)
            repeated = ~first & (documents[run] >= min_documents)
            # The first and the last line of a batch may go on in others. Their rows say how many documents this one has.
            undecided = ~repeated & ((run == 0) | (run == run[-1]))
            out = np.flatnonzero(repeated | undecided)
            amount = np.where(new_line, documents[run], 0)[out]
            found = batch.take(pa.array(out))
            yield pa.RecordBatch.from_arrays([*found.columns[:-1], pa.array(amount, mask=repeated[out])], names=schema.names)

    # An id of any type is compared by its hash.
    found = stored(ordered.select(*lines.columns, F.xxhash64("doc_id").alias("document")).mapInArrow(run, schema), "repeated-lines")
    undecided = found.where("documents is not null")
    totals = undecided.groupBy(*HASH).agg(F.sum("documents").alias("all_documents"), F.max("doc_id").alias("largest")).where(F.col("all_documents") >= min_documents)
    settled = undecided.join(totals, HASH).where(~F.col("doc_id").eqNullSafe(F.col("largest")))
    return found.where("documents is null").select(lines.columns).unionByName(settled.select(lines.columns))


def pack_bitmap(dropped: list[int]) -> bytes:
    """A compressed bitmap with a 1 for each line to keep; lines beyond its end are kept."""
    keep = np.ones(-(-(max(dropped) + 1) // 8) * 8, bool)
    keep[dropped] = False
    return zlib.compress(np.packbits(keep).tobytes())


def dropped_positions(bitmap: bytes) -> set[int]:
    return set(np.flatnonzero(np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8)) == 0).tolist())


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """A bitmap of the lines to keep for each document that loses some.

    Lines are compared without the white space around them and with A-Z in
    lower case. One of at least ``min_chars`` characters that at least
    ``min_documents`` documents have stays only in the one with the largest
    doc_id, there as often as it occurs. Rows with equal ids count as one
    document; a null id is the smallest. Columns: doc_id, text_key (a hash of
    the text, which tells rows with equal ids apart) and keep.
    """
    lines = stored(hashed_lines(docs, min_chars), "lines")
    dropped = repeated_lines(lines, min_documents).groupBy("doc_id", "text_key").agg(F.collect_set("position").alias("dropped"))
    schema = T.StructType([docs.schema["doc_id"]]).add("text_key", "long").add("keep", "binary")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        keep = pa.array(map(pack_bitmap, batch.column(2).to_pylist()), pa.binary())
        return pa.RecordBatch.from_arrays([*batch.columns[:2], keep], names=schema.names)

    return stored(arrow_map(dropped, run, schema), "bitmaps")


def kept_text(text: bytes, bitmap: bytes | None) -> tuple[bytes, int]:
    """The text without the lines that the bitmap drops, and their number."""
    if bitmap is None:
        return text, 0
    gone = dropped_positions(bitmap)
    return b"\n".join(line for i, line in enumerate(text.split(b"\n")) if i not in gone), len(gone)


def with_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """doc_id, text (as bytes, null as empty) and keep for every row of ``docs``."""
    keys = bitmaps.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "keep")
    texts = docs.select("doc_id", "text")
    same = texts["doc_id"].eqNullSafe(keys["_id"]) & (F.xxhash64(texts["text"]) == keys["_key"])
    return texts.join(keys, same, "left").select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"), "keep")


def without_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """doc_id and text of every row, each common line left in one document only; a null text becomes empty."""
    schema = T.StructType([docs.schema["doc_id"]]).add("text", "string")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [kept_text(text.as_py(), keep.as_py())[0].decode() for text, keep in zip(*batch.columns[1:], strict=True)]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=schema.names)

    return arrow_map(with_bitmaps(docs, keep_bitmaps(docs, min_chars, min_documents)), run, schema)


def document_line_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For all ``documents``: their lines, how many go, and a digest of the text that stays."""
    docs = table(spark, tables_dir, "documents")
    schema = T.StructType([docs.schema["doc_id"]]).add("n_lines", "long").add("n_dropped", "long").add("kept_sha256", "string")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        lines, dropped, digests = [], [], []
        for text, keep in zip(*batch.columns[1:], strict=True):
            text = text.as_py()
            left, gone = kept_text(text, keep.as_py())
            lines.append(text.count(b"\n") + 1)
            dropped.append(gone)
            digests.append(hashlib.sha256(left).hexdigest())
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64()), pa.array(digests, pa.string())], names=schema.names)

    return arrow_map(with_bitmaps(docs, keep_bitmaps(docs)), run, schema)
