"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept, stored as Parquet:
low quality goes, then texts in no known language, then all but one of each
group of near-duplicates; what remains is packed into token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.llm import language, ngram_join, packing, quality
from tradelens.llm.tables import stored_result, table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.without_low_quality(docs, table(spark, sf_dir, "labels"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return language.without_unknown_language(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return ngram_join.without_near_duplicates(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("quality classifier", good_documents),
    ("language identification", known_language),
    ("n-gram Jaccard join", distinct_documents),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the pieces, their token ids and places in sequences.

    The result of each stage stays in the shared folder; what it stored on the way is deleted.
    """
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored_result(spark, lambda stage=stage, docs=docs: stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
