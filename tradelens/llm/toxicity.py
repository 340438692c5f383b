"""Toxicity by a classifier chain.

Categories are predicted one after another by linear models on words; each
model also sees the probabilities of the categories before it. In training,
these come from models that did not see the document (out-of-fold predictions),
so that later models learn how far earlier ones can be trusted.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.labels import held_out, known_labels, training_sample
from tradelens.llm.tables import arrow_map, stored, table

#: Columns of ``labels`` in the order of the chain; poor quality comes first, as abuse often comes with it.
CATEGORIES = ("low_quality", "toxic")
#: Labelled documents that the chain is fitted on at most, on average.
TRAINING_ROWS = 10_000
#: Words per category that a model can use: those whose presence tells most.
VOCABULARY = 1000
MIN_DOCUMENTS = 5
FOLDS = 3
PENALTY = 0.0003

#: Lengths of word beginnings.
STEMS = (4, 5, 6, 7)
WORD = re.compile(r"[^\W\d_]+")


def distinct_words(text: str | None) -> set[str]:
    """The words of a text and their beginnings, which inflected and compound words share."""
    words = set(WORD.findall((text or "").lower()))
    return words.union(*({f"{w[:n]}-" for w in words if len(w) > n} for n in STEMS))


@dataclass(frozen=True)
class Link:
    """One category's model: weights of words and of the earlier categories' log odds."""

    intercept: float
    words: dict[str, float]
    earlier: tuple[float, ...]


def telling_words(rows: DataFrame, category: str, size: int) -> list[str]:
    """The ``size`` words whose presence moves the odds of a category most, for its frequency."""
    total, positive = rows.agg(F.count("*"), F.sum(category)).first()
    counts = rows.select(category, F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"), F.sum(category).alias("k")).where(F.col("n") >= MIN_DOCUMENTS)
    share = (positive + 1) / (total + 2)
    difference = (F.col("k") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    return [r[0] for r in counts.orderBy(F.abs(difference).desc(), "word").select("word").limit(size).collect()]


def fit_chain(rows: DataFrame, categories: tuple[str, ...] = CATEGORIES) -> list[Link]:
    """Fit the chain on (doc_id, words, *categories), a bounded sample with labels 0 and 1."""
    if not rows.head(1):
        return [Link(0.0, {}, (0.0,) * i) for i in range(len(categories))]
    vocabulary = list(dict.fromkeys(w for c in categories for w in telling_words(rows, c, VOCABULARY))) or ["-"]
    vectors = CountVectorizerModel.from_vocabulary(vocabulary, "words", "present").setBinary(True).setMinTF(1.0)
    data = vectors.transform(rows).select("present", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).alias("fold"), *categories)
    data = stored(data.withColumn("earlier", F.array().cast("array<double>")), "toxicity-training")
    chain = []

    def fit(some: DataFrame, category: str):
        return LogisticRegression(featuresCol="features", labelCol=category, regParam=PENALTY, maxIter=25, standardization=False).fit(some)

    for i, category in enumerate(categories):
        some = data.withColumn("_earlier", array_to_vector("earlier"))
        some = VectorAssembler(inputCols=["_earlier", "present"] if i else ["present"], outputCol="features").transform(some)
        model = fit(some, category)
        weights = model.coefficients.toArray()
        chain.append(Link(float(model.intercept), dict(zip(vocabulary, weights[i:].tolist(), strict=True)), tuple(weights[:i].tolist())))
        if i + 1 < len(categories):
            parts = []
            for fold in range(FOLDS):
                others = fit(some.where(F.col("fold") != fold), category)
                odds = vector_to_array("rawPrediction")[1]
                parts.append(others.transform(some.where(F.col("fold") == fold)).select("present", "fold", *categories, F.concat("earlier", F.array(F.greatest(F.lit(-8.0), F.least(F.lit(8.0), odds)))).alias("earlier")))
            data = parts[0]
            for part in parts[1:]:
                data = data.union(part)
            data = stored(data, "toxicity-training")
    return chain


def score_texts(docs: DataFrame, chain: list[Link], categories: tuple[str, ...] = CATEGORIES) -> DataFrame:
    """(doc_id, *categories): the probability of each category for every whole text."""
    words = sorted({w for link in chain for w in link.words})
    place = {w: i for i, w in enumerate(words)}
    weights = np.array([[link.words.get(w, 0.0) for link in chain] for w in words]).reshape(len(words), len(chain))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        known = place.keys()
        sums = np.array([weights[[place[w] for w in sorted(distinct_words(t.as_py()) & known)]].sum(0) for t in batch.column(1)])
        odds: list[np.ndarray] = []
        for i, link in enumerate(chain):
            total = link.intercept + sums[:, i] + sum((w * np.clip(o, -8, 8) for w, o in zip(link.earlier, odds, strict=True)), 0.0)
            odds.append(total)
        return pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(1 / (1 + np.exp(-o))) for o in odds)], names=["doc_id", *categories])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return arrow_map(docs.select("doc_id", "text"), run, f"doc_id {kind}, " + ", ".join(f"{c} double" for c in categories))


def score_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Probabilities of poor quality and toxicity of every document, and the verdict.

    Learns from about ``training_rows`` labelled documents that are not held
    out. Returns one row per row of ``docs``: doc_id, held_out, low_quality,
    toxic (probabilities) and is_toxic. Null counts as empty text.
    """
    known = known_labels(labels, ["quality", "toxic"]).select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    sample = training_sample(known, training_rows)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(3)), pa.array([sorted(distinct_words(t.as_py())) for t in batch.column(3)], pa.list_(pa.string()))], names=["doc_id", *CATEGORIES, "words"])

    # The sample's ids and labels are bounded, so every task can hold them.
    texts = docs.join(F.broadcast(sample), "doc_id").select("doc_id", *CATEGORIES, "text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    rows = stored(arrow_map(texts, run, f"doc_id {kind}, low_quality double, toxic double, words array<string>"), "labelled-words")
    scored = score_texts(docs, fit_chain(rows))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), *CATEGORIES, (F.col("toxic") >= 0.5).alias("is_toxic"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the toxicity of all ``documents``, learning from ``labels``."""
    return score_toxicity(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
