"""Links between the members of hash buckets, and the classes that links join.

Buckets of any size are compared in blocks of bounded size, so that no task
ever holds a bucket and no pair of rows leaves the task that compares it: each
block returns counts and one edge per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.tables import stored

#: Rows of a bucket that are compared with as many others at a time.
BLOCK = 256


def common_below(left: np.ndarray, right: np.ndarray, key: int) -> np.ndarray:
    """For pairs of rows of bucket keys: whether they share a key smaller than ``key``."""
    found = np.zeros(len(left), bool)
    for column in left.T:
        found |= ((column[:, None] == right) & (column < key)[:, None]).any(1)
    return found


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For rows 0 to n - 1 with edges a-b: the smallest row that each one reaches."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def compare_block(key: int, ids: np.ndarray, block: np.ndarray, weight: np.ndarray, keys: list[np.ndarray], data: list, similar: Callable) -> tuple | None:
    """Count the links between the two blocks of rows (or within one block).

    A pair counts only in the bucket with the smallest key that it shares.
    Returns ids, weights of linked rows and the id of a representative.
    """
    left, right = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
    p, q = np.nonzero(similar([data[i] for i in left], [data[i] for i in right]))
    a, b = left[p], right[q]
    if block.min() == block.max():
        a, b = a[a < b], b[a < b]
    if len(a):
        width = max(map(len, keys))
        padded = np.full((len(keys), width), -1, np.int64)
        for i, k in enumerate(keys):
            padded[i, : len(k)] = k
        other = np.where(padded < 0, -2, padded)  # padding never matches
        step = 1 << 16
        new = np.concatenate([~common_below(padded[a[i : i + step]], other[b[i : i + step]], key) for i in range(0, len(a), step)])
        a, b = a[new], b[new]
    if not len(a):
        return None
    links = np.bincount(a, weight[b], len(ids)) + np.bincount(b, weight[a], len(ids))
    order = np.argsort(ids, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    root = order[local_roots(len(ids), place[a], place[b])[place]]
    hit = np.flatnonzero(links)
    return ids[hit], links[hit].astype(np.int64), ids[root[hit]]


def bucket_links(members: DataFrame, items: DataFrame, similar: Callable[[list, list], np.ndarray]) -> DataFrame:
    """Find linked rows among the members of each bucket, whatever its size.

    ``members`` has (id, key, nth, size): the place of each row in its buckets;
    keys are not negative. ``items`` has (id, weight, data), ids unique.
    ``similar`` tells for two lists of data which pairs are linked. Returns
    (id, links, root): parts of each row's weight of linked rows, and an edge.
    """
    crowded = members.where("size > 1")
    keys = crowded.groupBy("id").agg(F.collect_list("key").alias("keys"))
    mine, blocks = F.floor(F.col("nth") / BLOCK), F.floor((F.col("size") - 1) / BLOCK)
    pairs = crowded.select("id", "key", mine.cast("int").alias("block"), F.explode(F.sequence(F.lit(0), blocks.cast("int"))).alias("other"))
    pairs = pairs.select("id", "key", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    loaded = stored(items.join(keys, "id"), "bucket-items")
    rows = pairs.join(loaded, "id").select("key", "low", "high", "id", "block", "weight", "keys", "data")
    rows = rows.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results(table: pa.Table, last: bool) -> tuple[list, pa.Table]:
            where = np.stack([table.column(c).to_numpy() for c in ("key", "low", "high")])
            starts = np.flatnonzero(np.concatenate([[True], (np.diff(where) != 0).any(0)]))
            ends = np.append(starts[1:], len(table))
            done = len(starts) if last else len(starts) - 1
            ids, block, weight = (table.column(c).to_numpy() for c in ("id", "block", "weight"))
            found = []
            if done:
                upto = int(ends[done - 1])
                keys_of = table.column("keys").slice(0, upto).combine_chunks()
                keys_of = keys_of.combine_chunks() if isinstance(keys_of, pa.ChunkedArray) else keys_of
                at, values = keys_of.offsets.to_numpy(), keys_of.values.to_numpy()
                data = table.column("data").slice(0, upto).to_pylist()
                for s, e in zip(starts[:done], ends[:done], strict=True):
                    if e - s > 1:
                        part = compare_block(int(where[0, s]), ids[s:e], block[s:e], weight[s:e], [values[at[i] : at[i + 1]] for i in range(s, e)], data[s:e], similar)
                        if part:
                            found.append(part)
            return found, table.slice(int(starts[done]) if done < len(starts) else len(table))

        def batch_of(found: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names=["id", "links", "root"])

        rest = None
        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([batch])
                found, rest = results(pa.concat_tables([rest, table]) if rest is not None and len(rest) else table, False)
                if found:
                    yield batch_of(found)
        if rest is not None and len(rest):
            found, _ = results(rest, True)
            if found:
                yield batch_of(found)

    return stored(rows.mapInArrow(run, "id long, links long, root long"), "links")


def components(edges: DataFrame) -> DataFrame:
    """(id, root): for every row of the edges (id, root), the smallest id that it reaches.

    Alternates two steps until each row points straight at its root: larger
    neighbours are tied to a row's smallest neighbour, then smaller ones are.
    Each step groups once, with sums made before the shuffle.
    """
    links = edges.select(F.greatest("id", "root").alias("a"), F.least("id", "root").alias("b")).where("a > b").distinct()
    links = stored(links, "edges")
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b").distinct()
        large = stored(large, "edges")
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(smallest, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")).select("e.a", "e.b").where("a > b").distinct()
        links = stored(small, "edges")
        roots = links.groupBy("a").agg(F.count("*").alias("n"))
        several = roots.where("n > 1").limit(1).count()
        inner = links.select(F.col("b").alias("a")).distinct().join(roots, "a", "left_semi").limit(1).count()
        if not several and not inner:
            return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
