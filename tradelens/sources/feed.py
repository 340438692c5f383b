"""Sources: landed text files and stored tables.

Landed files are read with Spark's text source, one row per ``\\n``-ended
line, recursively through subfolders; gzip files are decompressed by their
``.gz`` suffix. Only ``\\n`` ends a line, so a carriage return inside a
line is kept as sent. Each line keeps the path of its file relative to the
landing root, which identifies the sender's file in every later report.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _root_path(root: str) -> str:
    """The path part of a landing root: a URI's path, or a local path made absolute."""
    parsed = urlparse(root)
    path = parsed.path if parsed.scheme else os.path.abspath(root)
    return path.rstrip("/")


def _decoded_path(uri):
    # File paths come as URIs (a space is %20); a literal '+' must survive the
    # decoding, which would otherwise read it as a space.
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _lines_of(reader: DataFrameReader | DataStreamReader, root: str) -> DataFrame:
    root_path = _root_path(root) + "/"
    raw = (
        reader.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(root)
        .select(F.col("value").alias("line"), _decoded_path(F.col("_metadata.file_path")).alias("path"))
    )
    path = F.regexp_replace("path", r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    relative = F.when(path.startswith(root_path), F.substr(path, F.lit(len(root_path) + 1)))
    return raw.select(F.coalesce(relative, F.substring_index(path, "/", -1)).alias("feed_file"), F.col("line"))


def read_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """All lines under a landing folder: ``feed_file`` (relative path) and ``line``.

    ``root`` can also be a single file or a pattern; then ``feed_file`` is the
    file's name. Files whose name starts with ``_`` or ``.`` are not read, as
    everywhere in Spark: senders use such names for unfinished uploads.
    Plain and gzip files are both read, subfolders included; empty lines,
    headers, repeats and any byte of a line other than ``\\n`` are kept
    exactly.
    """
    return _lines_of(spark.read, root)


def stream_feed_lines(spark: SparkSession, root: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """``read_feed_lines`` as a stream: takes up the files under ``root`` as they land.

    A file must appear whole (written elsewhere, then moved in). Its time stamp
    does not matter: by default Spark passes over files a week older than the newest.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).option("maxFileAge", "36500d")
    return _lines_of(reader, root)
