"""Jaccard self-join of documents on word 5-grams, by chosen paths.

Documents are sets of word 5-grams. Each set is first reduced to ``POSITIONS``
sampled tokens (its smallest n-gram under as many hash functions), which two
sets share in proportion to their similarity. A run then splits all documents
recursively: every node of the recursion samples one position, and documents
with the same token there go on together. Small buckets are compared with brute
force; large ones are split further, and those that stay large to the end hold
documents that really are alike and are compared in blocks. One run keeps a pair
together with a known chance, so runs are repeated until the target recall.

Pairs are verified on their whole sets. Documents with equal sets are one item
with a weight.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.links import bucket_links
from tradelens.llm.tables import arrow_map, stored, table, with_running_total
from tradelens.llm.vectors import classes

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.99
POSITIONS = 64
#: Splits in a run at most, and the size up to which a bucket is compared at once.
DEPTH = 3
SMALL = 64
SEED = 7_919

ODD = np.uint64(0x9E3779B97F4A7C15)
TURN = np.uint64(0xC4CEB9FE1A85EC53)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (one to one)."""
    x = (x ^ (x >> np.uint64(32))) * TURN
    return (x ^ (x >> np.uint64(29))) * ODD


class Powers:
    """Powers of an odd number and of its inverse modulo 2^64, as many as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 17)
            steps = np.ones(size, np.uint64)
            steps[1:] = ODD
            self.up = np.multiply.accumulate(steps)
            steps[1:] = np.uint64(pow(int(ODD), -1, 1 << 64))
            self.down = np.multiply.accumulate(steps)
        return self.up, self.down


POWERS = Powers()


def word_ngrams(text: str | None, words: int = WORDS) -> np.ndarray:
    """Hashes of the distinct word n-grams of a text, ascending.

    Words are lower-cased and end at ASCII white space. A shorter text is one
    n-gram; a text without words has none.
    """
    data = b" ".join((text or "").lower().encode().split())
    if not data:
        return np.empty(0, np.uint64)
    letters = np.frombuffer(data, np.uint8)
    up, down = POWERS.upto(len(letters) + 1)
    upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * up[: len(letters)])])
    gaps = np.flatnonzero(letters == 32)
    starts, ends = np.concatenate([[0], gaps + 1]), np.append(gaps, len(letters))
    n = max(1, len(starts) - words + 1)
    starts, ends = starts[:n], ends[-n:]
    return np.unique(mix((upto[ends] - upto[starts]) * down[starts]))


def sampled_tokens(ngrams: np.ndarray, positions: int = POSITIONS) -> np.ndarray:
    """The smallest n-gram under each of ``positions`` hash functions."""
    random = np.random.default_rng(SEED)
    shift, factor = random.integers(0, 1 << 63, (2, positions, 1), np.uint64)
    factor |= np.uint64(1)
    least = np.full(positions, np.iinfo(np.uint64).max)
    for i in range(0, len(ngrams), 4096):
        least = np.minimum(least, ((ngrams[None, i : i + 4096] ^ shift) * factor).min(1))
    return least


def chosen_paths(tokens: np.ndarray, runs: int, depth: int = DEPTH) -> np.ndarray:
    """For rows of sampled tokens: the node that each run reaches after each split, not negative.

    The position that a node samples depends on the node alone, so all its
    documents sample the same one.
    """
    node = mix(np.arange(1, runs + 1, dtype=np.uint64) * ODD)[None, :].repeat(len(tokens), 0)
    nodes = []
    for _ in range(depth):
        position = ((node >> np.uint64(33)) % np.uint64(tokens.shape[1])).astype(np.int64)
        node = mix(node ^ mix(np.take_along_axis(tokens, position, 1) + node * TURN))
        nodes.append((node >> np.uint64(1)).astype(np.int64))
    return np.stack(nodes, 2)


def runs_needed(threshold: float = THRESHOLD, recall: float = RECALL, depth: int = DEPTH) -> int:
    """Runs after which a pair at the threshold has met with at least the chance ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**depth))


def jaccard_at_least(left: list[bytes], right: list[bytes], threshold: float = THRESHOLD) -> np.ndarray:
    """Which pairs of sets (ascending 32-bit hashes) have at least this Jaccard similarity."""
    sets = [np.frombuffer(x, np.uint32) for x in (*left, *right)]
    size = np.array([len(x) for x in sets], float)
    n = len(left)
    common = np.zeros((n, len(right)))
    if n * len(right) <= 16:
        for i in range(n):
            for j in range(len(right)):
                both = np.sort(np.concatenate([sets[i], sets[n + j]]))
                common[i, j] = (both[1:] == both[:-1]).sum()
    else:
        every = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), size.astype(int))
        order = np.argsort(every, kind="stable")
        every, owner = every[order], owner[order]
        column = np.cumsum(np.concatenate([[False], every[1:] != every[:-1]]))
        again = np.bincount(column)[column] > 1  # an n-gram of one set alone is in no intersection
        column, owner = np.unique(column[again], return_inverse=True)[1], owner[again]
        step = 4096
        for at in range(0, int(column.max(initial=-1)) + 1, step):
            some = slice(*np.searchsorted(column, [at, at + step]))
            has = np.zeros((len(sets), step), np.float32)
            has[owner[some], column[some] - at] = 1
            common += has[:n] @ has[n:].T
    return common >= threshold * (size[:n, None] + size[None, n:] - common) - 1e-9


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """Classes of documents linked by a 5-gram Jaccard similarity of at least ``threshold``.

    Returns one row per row of ``docs``: doc_id, text_key (MD5 of the text),
    class_id (the smallest doc_id that links reach) and n_links (other rows
    linked directly). Texts without words, and null texts, link with nothing.
    """
    runs = runs_needed(threshold, recall)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        same, data, tokens = [], [], np.zeros((batch.num_rows, POSITIONS), np.uint64)
        for i, text in enumerate(batch.column(2)):
            ngrams = word_ngrams(text.as_py())
            same.append(hashlib.md5(ngrams.tobytes()).digest() if len(ngrams) else None)
            # 32 bits tell the n-grams of two documents apart.
            data.append(np.unique((ngrams >> np.uint64(32)).astype(np.uint32)).tobytes())
            tokens[i] = sampled_tokens(ngrams)
        paths = chosen_paths(tokens, runs).reshape(batch.num_rows, -1)
        offsets = np.arange(0, paths.size + 1, runs * DEPTH, dtype="i4")
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(same, pa.binary()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(paths.ravel())), pa.array(data, pa.binary())], names=["doc_id", "text_key", "same", "paths", "data"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    sets = arrow_map(docs.select("doc_id", F.md5("text").alias("text_key"), "text"), run, f"doc_id {kind}, text_key string, same binary, paths array<long>, data binary")
    sets = stored(sets.withColumn("id", F.monotonically_increasing_id()), "ngram-sets")
    items = sets.where("same is not null").groupBy("same").agg(F.min("id").alias("id"), F.min("doc_id").alias("first"), F.count("*").alias("weight"))
    items = stored(items, "ngram-items")

    # Split level by level; what is alone leaves at once.
    path = sets.select("id", "paths").join(items.select("id"), "id", "left_semi")
    rows = path.select("id", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.slice("paths", r * DEPTH + 1, DEPTH))).alias("run", "nodes"))
    members = None
    for level in range(DEPTH):
        placed = stored(with_running_total(rows.select("id", F.element_at("nodes", level + 1).alias("key"), "nodes"), ["key"], None, "nth", whole="size").where("size > 1"), "paths")
        done = placed if level == DEPTH - 1 else placed.where(F.col("size") <= SMALL)
        done = done.select("id", "key", "nth", "size")
        members = done if members is None else members.unionByName(done)
        rows = placed.where(F.col("size") > SMALL).select("id", "nodes")
    weighed = items.select("id", "weight").join(sets.select("id", "data"), "id")
    found = bucket_links(members, weighed, lambda a, b: jaccard_at_least(a, b, threshold))
    return classes(sets.select("doc_id", "text_key", "same"), items, found, "doc_id").select("doc_id", "text_key", "class_id", "n_links")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of near-duplicates, the one with the smallest doc_id.

    A doc_id names a document: rows that repeat both doc_id and text count once.
    """
    found = stored(near_duplicate_classes(docs), "duplicate-classes")
    kept = found.where(F.col("class_id").eqNullSafe(F.col("doc_id"))).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    rows = docs.join(kept, docs["doc_id"].eqNullSafe(kept["_id"]) & F.md5(docs["text"]).eqNullSafe(kept["_key"]), "left_semi")
    return rows.dropDuplicates(["doc_id", "text"])


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of links of every document of ``documents``."""
    return near_duplicate_classes(table(spark, tables_dir, "documents")).select("doc_id", "class_id", "n_links")
