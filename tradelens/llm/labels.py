"""Labels of documents, one row per document, and the share of them that trains models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document's label may only be used to measure a model."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def known_labels(labels: DataFrame, names: list[str]) -> DataFrame:
    """(doc_id, *names): the usual 0/1 label of each document; ties count as 1.

    Repeated rows are averaged; documents that lack one of the labels are left out.
    """
    votes = labels.where("doc_id is not null").groupBy("doc_id").agg(*(F.avg(n).alias(n) for n in names))
    return votes.select("doc_id", *((F.col(n) >= 0.5).cast("double").alias(n) for n in names)).dropna()


def training_sample(labels: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` of the labelled documents that are not held out, chosen by a hash of doc_id."""
    usable = labels.where(~held_out(F.col("doc_id")))
    share = min(1.0, rows / max(1, usable.count()))
    return usable.where(F.pmod(F.xxhash64("doc_id", F.lit("training")), F.lit(1 << 20)) < int(share * (1 << 20)))
