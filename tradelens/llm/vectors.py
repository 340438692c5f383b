"""Near-duplicate vectors by cross-polytope hashing.

Each table of the index turns a vector by fast Hadamard rotations (random signs
between Walsh-Hadamard transforms) and names it by the axis it then lies
nearest to. Two such names make a bucket; the next-nearest axes give further
buckets to probe. Vectors that share a bucket are compared exactly, in double
precision. Equal vectors are one item with a weight.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.links import bucket_links, components
from tradelens.llm.tables import arrow_map, stored, table, with_running_total

THRESHOLD = 0.98
TABLES = 8
#: Buckets per table: the nearest one and the best probes.
PROBES = 3
SEED = 20_240_607


def rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three times: flip signs, then a fast Walsh-Hadamard transform. Rows are vectors."""
    n, width = x.shape
    for sign in signs:
        x = x * sign
        h = 1
        while h < width:
            pairs = x.reshape(n, width // (2 * h), 2, h)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, width)
            h *= 2
        x = x / np.sqrt(width)
    return x


def cross_polytope_keys(x: np.ndarray, tables: int = TABLES, probes: int = PROBES) -> np.ndarray:
    """Bucket numbers of unit vectors, ``probes`` for each table, not negative."""
    n, dim = x.shape
    width = 1 << max(1, (dim - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, width - dim)))
    random = np.random.default_rng(SEED)
    out = []
    for t in range(tables):
        axes, losses = [], []
        for _ in range(2):
            turned = rotate(x, random.choice([-1.0, 1.0], (3, width)))
            size = np.abs(turned)
            near = np.argsort(-size, axis=1, kind="stable")[:, :2]
            top = np.take_along_axis(turned, near, 1)
            axes.append(2 * near + (top < 0))
            losses.append(np.abs(top[:, 0]) - np.abs(top[:, 1]))
        first, second = axes
        options = np.stack([first[:, 0] * 2 * width + second[:, 0], first[:, 1] * 2 * width + second[:, 0], first[:, 0] * 2 * width + second[:, 1], first[:, 1] * 2 * width + second[:, 1]], 1)
        loss = np.stack([np.zeros(n), losses[0], losses[1], losses[0] + losses[1]], 1)
        best = np.argsort(loss, axis=1, kind="stable")[:, :probes]
        out.append(np.take_along_axis(options, best, 1) + t * 4 * width * width)
    return np.concatenate(out, 1)


def linked_vectors(vectors: DataFrame, threshold: float = THRESHOLD, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """Links between vectors of equal label whose cosine is at least ``threshold``.

    Returns one row per input row: vec_id, n_links (other rows linked to it),
    component_id (smallest vec_id reachable by links) and kept (vec_id is that
    smallest). Vectors without label, null, zero, or with null or non-finite
    parts link with nothing; vectors of different width neither.
    """
    value = F.col("embedding")
    bad = value.isNull() | F.exists(value, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))) | ~F.exists(value, lambda v: v != 0)
    usable = F.col("label").isNotNull() & ~F.coalesce(bad, F.lit(True))
    rows = vectors.select("vec_id", "label", F.when(usable, F.transform(value, lambda v: v.cast("double") + F.lit(0.0))).alias("embedding"))
    rows = stored(rows.select("vec_id", "label", "embedding", F.when(usable, F.unhex(F.sha2(F.concat_ws(",", F.col("label").cast("string"), F.array_join(F.col("embedding").cast("array<string>"), " ")), 256))).alias("same")), "vectors")
    distinct = rows.where("same is not null").groupBy("same").agg(F.min("vec_id").alias("first"), F.count("*").alias("weight"), F.first("label").alias("label"), F.first("embedding").alias("embedding"))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        same, weight, label = (batch.column(i) for i in (0, 2, 3))
        lists = batch.column(4)
        at, values = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
        width = np.diff(at)
        keys: list[np.ndarray] = [np.empty(0, np.int64)] * len(width)
        data: list[bytes] = [b""] * len(width)
        labels = label.to_numpy(zero_copy_only=False).astype(np.int64)
        for w in np.unique(width):
            mine = np.flatnonzero(width == w)
            x = values[at[mine][:, None] + np.arange(w)]
            x = x / np.abs(x).max(1, keepdims=True)
            x = x / np.linalg.norm(x, axis=1, keepdims=True)
            buckets = cross_polytope_keys(x, tables, probes).astype(np.uint64)
            group = (labels[mine].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(int(w) * 0xC2B2AE3D27D4EB4F % 2**64))[:, None]
            mixed = (group ^ (buckets * np.uint64(0xD6E8FEB86659FD93))) * np.uint64(0xFF51AFD7ED558CCD)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xC4CEB9FE1A85EC53)
            mixed = ((mixed ^ (mixed >> np.uint64(29))) >> np.uint64(1)).astype(np.int64)
            for i, k, v in zip(mine, mixed, x, strict=True):
                keys[i], data[i] = np.unique(k), labels[i].tobytes() + v.tobytes()
        return pa.RecordBatch.from_arrays([same, batch.column(1), weight, pa.array(keys, pa.list_(pa.int64())), pa.array(data, pa.binary())], names=["same", "first", "weight", "keys", "data"])

    items = arrow_map(distinct, run, "same binary, first long, weight long, keys array<long>, data binary")
    items = stored(items.withColumn("id", F.monotonically_increasing_id()), "vector-items")
    members = with_running_total(items.select("id", F.explode("keys").alias("key")), ["key"], None, "nth", whole="size")

    def similar(left: list[bytes], right: list[bytes]) -> np.ndarray:
        # A shared bucket number can be chance: only vectors of one label and width are compared.
        out = np.zeros((len(left), len(right)), bool)
        kind = lambda rows: np.array([hash((len(r), r[:8])) for r in rows])
        lk, rk = kind(left), kind(right)
        for k in np.intersect1d(lk, rk):
            a, b = np.flatnonzero(lk == k), np.flatnonzero(rk == k)
            x, y = (np.frombuffer(b"".join(rows[i][8:] for i in some)).reshape(len(some), -1) for rows, some in ((left, a), (right, b)))
            out[np.ix_(a, b)] = x @ y.T >= threshold
        return out

    found = bucket_links(members, items.select("id", "weight", "data"), similar)
    return classes(rows, items, found, "vec_id").select("vec_id", "n_links", F.col("class_id").alias("component_id"), F.coalesce(F.col("vec_id") == F.col("class_id"), F.lit(False)).alias("kept"))


def classes(rows: DataFrame, items: DataFrame, found: DataFrame, name: str) -> DataFrame:
    """Bring links between items back to the rows that they stand for.

    ``rows`` has ``name`` and ``same``, the key of the item that a row equals
    (null: none). Adds n_links and class_id, the smallest ``name`` of a class.
    """
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = components(found.select("id", "root"))
    known = items.select("id", "same", "first", "weight").join(links, "id", "left").join(roots, "id", "left").select("same", "first", "weight", "links", F.coalesce("root", "id").alias("root"))
    known = stored(known, "classes")
    smallest = known.groupBy("root").agg(F.min("first").alias("class_id"))
    known = known.join(smallest, "root").select("same", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "class_id")
    return rows.join(known, "same", "left").withColumns({"n_links": F.coalesce("n_links", F.lit(0)), "class_id": F.coalesce("class_id", name)})


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link all near-equal vectors of ``embeddings``."""
    return linked_vectors(table(spark, tables_dir, "embeddings"))
