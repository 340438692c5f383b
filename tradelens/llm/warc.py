"""Web archives: write captures as WARC records, read them back, assemble transactions.

A capture is three records that name each other by WARC-Concurrent-To: the
request, the response (or a revisit, if the same payload is archived already)
and metadata. Archives are gzip files. Spark's text source writes them, with the
two blank lines that end a record as separator, and reads them, with the version
line as separator; so they can lie in any store that Spark reaches, and no
archive is held in memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.llm.tables import stored, table
from tradelens.sources.sinks import new_run_dir

#: Payloads below this size are always archived in full.
MIN_REVISIT_BYTES = 100
END = "\r\n\r\n"
VERSION = "WARC/1."
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END


def header(**fields: Column | str) -> Column:
    """The header lines of a record, without those whose value is null."""
    lines = [F.concat(F.lit(name.replace("_", "-") + ": "), value if isinstance(value, Column) else F.lit(value)) for name, value in fields.items()]
    return F.concat(F.lit(VERSION + "0\r\n"), F.concat_ws("\r\n", *lines), F.lit(END))


def write_archives(captures: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write (id, url, payload) as gzip WARC files into the new folder ``path``.

    ``id`` should be unique, since it names the records; a null payload counts as empty and a
    null url as unknown. Of equal payloads of at least ``MIN_REVISIT_BYTES``
    only that with the smallest id is written; the others refer to it.
    """
    url = F.regexp_replace(F.coalesce("url", F.lit("urn:unknown")), r"\s", "%20")
    rows = captures.select("id", url.alias("url"), F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload"))
    digest = F.sha2("payload", 256)
    large = rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).select("id", digest.alias("digest"))
    large = stored(large, "payload-digests")
    again = large.groupBy("digest").agg(F.min("id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = large.join(again, "digest").where("id > original").select("id", "original")
    rows = rows.join(revisits, "id", "left").withColumn("digest", digest)

    name = lambda kind, id: F.concat(F.lit(f"<urn:capture:{kind}:"), id.cast("string"), F.lit(">"))
    response, revisit = name("response", F.col("id")), F.col("original").isNotNull()
    size = F.octet_length("payload")
    shared = {"WARC_Target_URI": F.col("url"), "WARC_Date": date}
    # A record is the header, the block and the separator that the text source adds.
    request = F.concat(F.lit("GET "), F.col("url"), F.lit(" HTTP/1.1" + END))
    notes = F.concat(F.lit("payload-length: "), size.cast("string"), F.lit("\r\n"))
    full = F.concat(
        header(WARC_Type=F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")), WARC_Record_ID=response, **shared, WARC_Payload_Digest=F.concat(F.lit("sha256:"), F.col("digest")), WARC_Refers_To=name("response", F.col("original")), Content_Type="application/http; msgtype=response", Content_Length=(F.when(revisit, 0).otherwise(size) + len(HTTP_HEAD)).cast("string")).cast("binary"),
        F.lit(HTTP_HEAD).cast("binary"),
        F.when(revisit, F.lit(b"")).otherwise(F.col("payload")),
    )
    records = F.array(
        F.concat(header(WARC_Type="request", WARC_Record_ID=name("request", F.col("id")), **shared, WARC_Concurrent_To=response, Content_Type="application/http; msgtype=request", Content_Length=F.octet_length(request).cast("string")), request).cast("binary"),
        full,
        F.concat(header(WARC_Type="metadata", WARC_Record_ID=name("metadata", F.col("id")), **shared, WARC_Concurrent_To=response, Content_Type="application/warc-fields", Content_Length=F.octet_length(notes).cast("string")), notes).cast("binary"),
    )
    rows.select(F.explode(records.cast("array<string>")).alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


FIELD = re.compile(rb"^([^:\r\n]+):[ \t]*(.*?)[ \t]*\r?$", re.MULTILINE)
LENGTH = re.compile(rb"^content-length:[ \t]*(\d+)", re.MULTILINE | re.IGNORECASE)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of gzip WARC files.

    Columns: type, record_id, refers_to, url, date, digest, concurrent_to (all
    identifiers that the record names), complete and block. ``block`` is cut to
    the declared length. A block that holds the text of a version line itself
    comes in parts, which are joined again until its length is complete; a gzip
    file is always read by one task, in order. Where a file ends inside a
    record, that record has what there is of it and is not ``complete``.
    """
    names = ["WARC-Type", "WARC-Record-ID", "WARC-Refers-To", "WARC-Target-URI", "WARC-Date", "WARC-Payload-Digest"]
    columns = ["type", "record_id", "refers_to", "url", "date", "digest"]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    schema = schema.add("concurrent_to", T.ArrayType(T.StringType())).add("complete", "boolean").add("block", "binary")
    types = [*[pa.string()] * len(columns), pa.list_(pa.string()), pa.bool_(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[list] = []
        parts: list[bytes] = []  # of the record that is not complete yet
        missing, file = 0, None

        def finish() -> None:
            data = VERSION.encode().join(parts) if len(parts) > 1 else parts[0]
            head = data.find(END.encode())
            found = [(k.decode("latin-1").lower(), v.decode(errors="replace")) for k, v in FIELD.findall(data[: head if head >= 0 else len(data)])]
            fields, start = dict(found), head + len(END) if head >= 0 else len(data)
            block = data[start : start + int(fields.get("content-length", 0))]
            rows.append([*(fields.get(n.lower()) for n in names), [v for k, v in found if k == "warc-concurrent-to"], missing <= 0, block])
            parts.clear()

        def taken() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=schema.names)
            rows.clear()
            return batch

        for batch in batches:
            for piece, source in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if source != file:
                    if parts:
                        finish()  # the file before ended inside this record
                    file = source
                    continue  # what stands before the first record of a file
                if parts:
                    missing -= len(piece) + len(VERSION)
                else:
                    head = piece.find(END.encode())
                    length = LENGTH.search(piece, 0, head) if head >= 0 else None
                    # Without the end of its header, a record cannot be complete.
                    missing = head + len(END) + int(length[1]) - len(piece) if length else int(head < 0)
                parts.append(piece)
                if missing <= 0:
                    finish()
            if rows:
                yield taken()
        if parts:
            finish()
            yield taken()

    pieces = spark.read.option("lineSep", VERSION).text(path).select(F.col("value").cast("binary").alias("value"), "_metadata.file_path")
    return pieces.mapInArrow(run, schema)


def assemble_transactions(records: DataFrame) -> DataFrame:
    """One row per capture, from the records that are concurrent to its response.

    Columns: capture (the response's record id), url, date, response (type,
    digest, refers_to, head, payload), requests and metadata (arrays of
    record_id and block, by record id; null where the archive has none). Either
    side may name the other. Incomplete records, and requests and metadata
    without a response, are left out.
    """
    records = records.where("complete")
    head = F.expr("locate(X'0D0A0D0A', block)")
    cut = F.when(head > 0, head + 3).otherwise(F.lit(0))
    answer = F.col("type").isin("response", "revisit")
    response = records.where(answer).select(
        F.col("record_id").alias("capture"), "url", "date",
        F.struct("type", "digest", "refers_to", F.substring("block", F.lit(1), cut).alias("head"), F.substring("block", cut + 1, F.octet_length("block")).alias("payload")).alias("response"),
    )
    # Payloads stay out of this table, so that finding the links costs little.
    linked = stored(records.where(F.col("type").isin("response", "revisit", "request", "metadata")).select("type", "record_id", "concurrent_to", F.when(~answer, F.col("block")).alias("block")), "concurrent-records")
    others = linked.where(~answer)
    forth = others.select(F.explode(F.array_distinct("concurrent_to")).alias("capture"), "type", "record_id", "block")
    named = linked.where(answer).select(F.col("record_id").alias("capture"), F.explode(F.array_distinct("concurrent_to")).alias("record_id"))
    back = others.join(named, "record_id").where(~F.array_contains("concurrent_to", F.col("capture"))).select(forth.columns)
    some = lambda kind: F.sort_array(F.collect_list(F.when(F.col("type") == kind, F.struct("record_id", "block"))))
    grouped = forth.unionByName(back).groupBy("capture").agg(some("request").alias("requests"), some("metadata").alias("metadata"))
    found = grouped.select("capture", *(F.when(F.size(c) > 0, F.col(c)).alias(c) for c in ("requests", "metadata")))
    return response.join(found, "capture", "left")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all ``pages``, read the archives back and describe each page's payload.

    Columns: page_id, payload_bytes, payload_digest, record_type and refers_to.
    A response is measured by its archived payload, a revisit by what its
    records say of the payload that it refers to.
    """
    pages = table(spark, tables_dir, "pages")
    path = new_run_dir(spark, "archives")
    write_archives(pages.select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload")), path)
    captures = assemble_transactions(read_archives(spark, path))
    number = lambda name: F.regexp_extract(name, r":(-?\d+)>$", 1).cast("long")
    full = F.col("response.type") == "response"
    said = F.regexp_extract(F.col("metadata")[0]["block"].cast("string"), r"payload-length: (\d+)", 1).cast("long")
    return captures.select(
        number("capture").alias("page_id"),
        F.when(full, F.octet_length("response.payload")).otherwise(said).cast("long").alias("payload_bytes"),
        F.when(full, F.sha2("response.payload", 256)).otherwise(F.regexp_replace("response.digest", "^sha256:", "")).alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        number("response.refers_to").alias("refers_to"),
    )
