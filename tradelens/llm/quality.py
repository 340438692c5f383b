"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees are grown on the statistics of labelled documents; each path from
a root to a node is a rule, a conjunction of thresholds. A logistic regression
with a lasso penalty keeps few of the rules, with weights. The result is one
Spark column expression, which scores any table that has the statistics.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.labels import held_out, known_labels
from tradelens.llm.tables import arrow_map, stored, table, without

TREES = 16
DEPTH = 3
LASSO = 0.002

#: Kinds of UTF-8 bytes whose share of the text is a statistic.
KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".?",
    "shout": b"!",
    "pause": b",;:",
    "bar": b"|",
    "symbol": b"#$%&*+<=>@^_~\\/{}[]",
    "quote": b"'\"()-",
    "space": b" \t\r\x0b\x0c",
    "newline": b"\n",
}
STATISTICS = [*KINDS, "beyond_ascii", "log_words", "word_length", "distinct_words", "distinct_lines", "longest_symbols"]


def text_statistics(text: str | None, kind_of: np.ndarray) -> list[float]:
    """The statistics of a whole text, all 0 for null and empty texts."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(kind_of[np.frombuffer(data, np.uint8)], minlength=len(KINDS) + 2)[1:] / len(data)
    lines = data.split(b"\n")
    # Junk can fill only a part of the text: the symbols of its densest tenth.
    marks = np.frombuffer(data, np.uint8)
    step = max(1, len(marks) // 10)
    odd = (kind_of[marks] == 4) | (kind_of[marks] == 6) | (kind_of[marks] == 7)
    densest = np.add.reduceat(odd, np.arange(0, len(marks), step)).max() / step
    return [*counts, log(len(words)), len(data) / len(words), len(set(words)) / len(words), len(set(lines)) / len(lines), float(densest)]


def with_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, *STATISTICS) of every document; text_key is the MD5 of the text."""
    kind_of = np.zeros(256, np.int64)
    for i, letters in enumerate(KINDS.values(), 1):
        kind_of[list(letters)] = i
    kind_of[128:] = len(KINDS) + 1

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = np.array([text_statistics(t.as_py(), kind_of) for t in batch.column(2)])
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, values.T)], names=["doc_id", "text_key", *STATISTICS])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_key string, " + ", ".join(f"{s} double" for s in STATISTICS)
    return arrow_map(docs.select("doc_id", F.md5("text").alias("text_key"), "text"), run, schema)


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold


def holds(rule: tuple[Condition, ...]) -> Column:
    return reduce(and_, (c.column() for c in rule))


def tree_rules(node, path: tuple[Condition, ...] = ()) -> list[tuple[Condition, ...]]:
    """The paths from the root of a fitted tree to each of its other nodes."""
    rules = [path] if path else []
    if node.subtreeDepth():
        split = node.split()
        name, at = STATISTICS[split.featureIndex()], split.threshold()
        rules += tree_rules(node.leftChild(), (*path, Condition(name, False, at)))
        rules += tree_rules(node.rightChild(), (*path, Condition(name, True, at)))
    return rules


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model over rules; ``score`` compiles it into a column expression."""

    intercept: float
    rules: list[tuple[tuple[Condition, ...], float]]

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total += F.when(holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_rules(rows: DataFrame, label: str = "quality", trees: int = TREES, depth: int = DEPTH, lasso: float = LASSO) -> RuleEnsemble:
    """Fit the ensemble on statistics with a 0/1 ``label``.

    With labels of one class only, or none, every text gets the smoothed share
    of that class.
    """
    good, total = rows.agg(F.sum(label), F.count(label)).first()
    good = good or 0
    if not 0 < good < total:
        share = (good + 1) / (total + 2)
        return RuleEnsemble(log(share / (1 - share)), [])
    data = stored(rows.select(F.col(label).alias("label"), *STATISTICS), "quality-training")
    data = data.withColumn("features", array_to_vector(F.array(*STATISTICS)))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, subsamplingRate=0.7, minInstancesPerNode=5, featureSubsetStrategy="onethird").fit(data)
    rules = list(dict.fromkeys(r for tree in forest.trees for r in tree_rules(tree._call_java("rootNode"))))
    held = F.array(*(holds(r).cast("double") for r in rules))
    model = LogisticRegression(elasticNetParam=1.0, regParam=lasso, standardization=False, maxIter=60).fit(data.select("label", array_to_vector(held).alias("features")))
    weights = model.coefficients.toArray()
    return RuleEnsemble(float(model.intercept), [(r, float(w)) for r, w in zip(rules, weights, strict=True) if abs(w) > 1e-6])


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score the quality of every document, from its text alone.

    Learns from the labels of documents that are not held out. Returns one row
    per row of ``docs``: doc_id, held_out, score (0 to 1), predicted (1 from a
    score of 0.5) and text_key. Null counts as empty text.
    """
    found = stored(with_statistics(docs), "text-statistics")
    known = known_labels(labels, ["quality"]).where(~held_out(F.col("doc_id")))
    model = fit_rules(found.join(known, "doc_id"))
    scored = found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score().alias("score"), "text_key")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "text_key")


def without_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents whose predicted quality is 0."""
    return without(docs, score_documents(docs, labels).where("predicted = 0"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all ``documents``, learning from ``labels``."""
    return score_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")).drop("text_key")
