"""Sharding by balanced label propagation: equal texts gather in one shard, sizes stay even.

Documents with equal texts are linked. Each starts in some shard; round by
round the copies of a text move to the shard that holds most of them, as far as
quotas between the shards allow. Copies of one text in one shard behave alike,
so the rounds work on one row per text and shard, whatever the number of
copies. A text with more copies than a shard takes fills whole shards. Texts
without copies have no links and fill up what is left, so that shard counts
differ by at most one row.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.tables import stored, table, utf8_bytes, with_running_total

SHARDS = 24
#: Bytes that a row needs besides its text.
ROW_BYTES = 8


def quotas(wishes: np.ndarray, load: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """How many of the wished moves (from, to) can happen at once without overfilling a shard.

    Moves between two shards that cancel out always can; others share the room
    that there is.
    """
    swaps = np.minimum(wishes, wishes.T)
    others = wishes - swaps
    while True:
        over = load + others.sum(0) - others.sum(1) - capacity
        if not (over > 0).any():
            return swaps + others
        for to in np.flatnonzero(over > 0):
            arriving = int(others[:, to].sum())
            if arriving:
                others[:, to] = others[:, to] * max(0, arriving - int(over[to])) // arriving


def propagate(state: DataFrame, capacity: np.ndarray, max_rounds: int = 40) -> DataFrame:
    """Move the copies of each group towards the shard that holds most of them.

    ``state`` has one row (group, shard, n) for each group and shard. Rounds end
    when no copy has a better shard with room.
    """
    shards = len(capacity)
    is_open = np.ones(shards, bool)
    group = Window.partitionBy("group")
    for _ in range(max_rounds):
        here = F.struct("n", F.xxhash64("group", "shard").alias("tie"), "shard")
        opened = F.array(*(F.lit(bool(x)) for x in is_open))
        best = F.max(F.when(opened[F.col("shard")], here)).over(group)
        # Where no more copies can come in, those that are no more than elsewhere leave.
        own = F.struct("n", F.when(opened[F.col("shard")], here["tie"]).otherwise(F.lit(-(1 << 63))).alias("tie"), "shard")
        wished = state.select("*", F.when(best > own, best["shard"]).otherwise(F.col("shard")).cast("int").alias("target"))
        # Small groups go first: they can stay whole, while large ones fill what is left.
        wished = with_running_total(wished.sortWithinPartitions("n"), ["shard", "target"], "n", "before")
        flows = np.zeros((shards, shards), np.int64)
        wished = stored(wished, "wishes")
        for r in wished.groupBy("shard", "target").agg(F.sum("n")).collect():  # at most shards x shards rows
            flows[r[0], r[1]] = r[2]
        load, staying = flows.sum(1), flows.diagonal().copy()
        np.fill_diagonal(flows, 0)
        moves = quotas(flows, load, capacity)
        if not flows.sum():
            break
        # Where nothing more can go, copies gather in their next best shard.
        is_open &= (staying < capacity) & ((moves.sum(0) > 0) | (flows.sum(0) == 0))
        if not moves.sum():
            continue
        quota = F.array(*(F.lit(int(x)) for x in moves.ravel()))[F.col("shard") * shards + F.col("target")]
        moved = F.greatest(F.lit(0), F.least(F.col("n"), quota - F.col("before")))
        parts = F.array(F.struct(F.col("target").alias("shard"), moved.alias("n")), F.struct(F.col("shard").alias("shard"), (F.col("n") - moved).alias("n")))
        state = wished.select("group", F.inline(parts)).where("n > 0").groupBy("group", "shard").agg(F.sum("n").alias("n"))
        state = stored(state, "shards")
    return state


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Give every document a shard; row counts of shards differ by at most one.

    Null counts as empty text; repeated rows are rows of their own. Columns:
    doc_id, size (UTF-8 bytes and 8), text_crc32, law, shard, slot (gapless in
    each shard), grown_shard (null: this law moves rows between all shards
    when one more is added).
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (utf8_bytes(F.col("text")) + ROW_BYTES).alias("size"), F.crc32(text).alias("text_crc32"), F.unhex(F.md5(text)).alias("group"))
    rows = stored(with_running_total(rows, ["group"], None, "nth", whole="copies"), "copies")
    total = rows.count()
    capacity = np.array([total // shards + (s < total % shards) for s in range(shards)], np.int64)

    linked = rows.where("copies > 1")
    groups = linked.where("nth = 0").select("group", "copies")
    # Deal the copies out one by one, as evenly as the final shards.
    started = with_running_total(groups, [], "copies", "start")
    shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    count = lambda upto: F.floor((upto - 1 - F.col("shard")) / shards) + 1  # numbers below ``upto`` that fall to this shard
    state = started.select("group", "start", "copies", shard.alias("shard")).select("group", "shard", (count(F.col("start") + F.col("copies")) - count(F.col("start"))).cast("long").alias("n")).where("n > 0")
    state = propagate(stored(state, "shards"), capacity)

    state = stored(with_running_total(state, ["shard"], "n", "slot"), "slots")
    load = np.zeros(shards, np.int64)
    for r in state.groupBy("shard").agg(F.sum("n")).collect():
        load[r[0]] = r[1]
    before = F.coalesce(F.sum("n").over(Window.partitionBy("group").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Each text has at most one range per shard.
    ranges = state.select("group", "shard", "slot", before.alias("first")).groupBy("group").agg(F.array_sort(F.collect_list(F.struct("first", "shard", "slot"))).alias("ranges"))
    mine = F.element_at(F.filter("ranges", lambda r: r["first"] <= F.col("nth")), -1)
    placed = linked.join(ranges, "group").select("doc_id", "size", "text_crc32", mine["shard"].alias("shard"), (mine["slot"] + F.col("nth") - mine["first"]).alias("slot"))

    single = with_running_total(rows.where("copies = 1").select("doc_id", "size", "text_crc32"), [], None, "nth")
    ends = np.cumsum(capacity - load)
    to = F.lit(0)
    for end in ends[:-1]:
        to = to + (F.col("nth") >= int(end)).cast("int")
    shift = F.array(*(F.lit(int(x)) for x in load - (ends - (capacity - load))))
    filled = single.select("doc_id", "size", "text_crc32", to.alias("shard"), "nth").select("doc_id", "size", "text_crc32", "shard", (F.col("nth") + shift[F.col("shard")]).alias("slot"))
    return placed.unionByName(filled).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all ``documents`` into 24 shards of equal row counts, equal texts together."""
    return shard_documents(table(spark, tables_dir, "documents"))
