"""Best-fit packing of documents into token sequences by linear grouping.

Only the number of pieces of each length matters for a packing, and there are
at most ``capacity`` lengths. So the plan is made from a histogram whose size
does not depend on the data:

1. Large lengths are sorted, cut into groups of equal cardinality and rounded
   up to the largest length of their group, which leaves few sizes.
2. For these sizes a linear programme over configurations (sets of sizes that
   fit into one sequence) is solved by column generation.
3. The real lengths replace the rounded ones.
4. What is left, and all small pieces, goes by best fit, longest first, into
   the sequence with the least room that still takes it.

The plan says where the n-th piece of each length goes; every task then places
its own rows.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.llm.bpe import DEFAULT_TOKENIZER, encoder
from tradelens.llm.tables import arrow_map, stored, table, with_running_total

CAPACITY = 4096
#: The id that ends every document.
END_OF_TEXT = 1
#: Sizes left after rounding, and the share of a sequence from which a length is large.
GROUPS = 24
LARGE = 1 / 6


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Whole multiples of configurations that together hold nearly all of ``demand``.

    Solves the relaxed programme by column generation and rounds down; what
    rounding leaves is less than one sequence for each size.
    """
    k, most = len(sizes), capacity // int(sizes.min())
    basis = np.diag((capacity // sizes).astype(float))
    amount = demand / np.diag(basis)
    for _ in range(50 * k):
        price = np.linalg.solve(basis.T, np.ones(k))
        best, chosen = np.zeros(capacity + 1), np.zeros((capacity + 1, k))
        for _ in range(most):  # one more piece in the configuration each time
            value, column = best.copy(), chosen.copy()
            for i, size in enumerate(sizes):
                gain = best[: capacity + 1 - size] + price[i]
                at = np.flatnonzero(gain > value[size:] + 1e-12)
                value[at + size] = gain[at]
                column[at + size] = chosen[at]
                column[at + size, i] += 1
            best, chosen = value, column
        if best[-1] <= 1 + 1e-7:
            break
        step = np.linalg.solve(basis, chosen[-1])
        ratio = np.where(step > 1e-9, amount / np.where(step > 1e-9, step, 1), np.inf)
        leave = int(ratio.argmin())
        amount = np.maximum(amount - ratio[leave] * step, 0)
        amount[leave] = ratio[leave]
        basis[:, leave] = chosen[-1]
    return [(basis[:, j].astype(int), int(amount[j] + 1e-9)) for j in range(k)]


def plan_packing(histogram: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Where the pieces of each length go.

    Rows (length, first, sequence, offset), sorted: from number ``first`` on,
    pieces of this length go one each to ``sequence`` and those after it, at
    ``offset``, until the next row of the same length.
    """
    left = {n: c for n, c in sorted(histogram.items(), reverse=True) if c > 0 and n > 0}
    used: dict[int, int] = defaultdict(int)
    runs: list[tuple[int, int, int, int]] = []
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by free length: (first sequence, how many)
    sequences = 0

    def place(length: int, count: int, sequence: int, offset: int) -> None:
        runs.append((length, used[length], sequence, offset))
        used[length] += count
        left[length] -= count

    def give_back(space: int, first: int, count: int) -> None:
        if count and space:
            room[space].append((first, count))

    large = [n for n in left if n > capacity * LARGE]
    total = sum(left[n] for n in large)
    groups = min(GROUPS, total)  # few pieces need no rounding: each is a group of its own
    if groups:
        # Cut the sorted lengths into groups of equal cardinality.
        queues: list[list[list[int]]] = [[] for _ in range(groups)]
        edge, seen = [total * (g + 1) // groups for g in range(groups)], 0
        for n in large:
            count = left[n]
            while count:
                g = int(np.searchsorted(edge, seen, side="right"))
                some = min(count, edge[g] - seen)
                queues[g].append([n, some])
                seen, count = seen + some, count - some
        sizes = np.array([q[0][0] for q in queues])
        distinct, group_of = np.unique(-sizes, return_inverse=True)
        merged: list[list[list[int]]] = [[] for _ in distinct]
        for g, q in enumerate(queues):
            merged[group_of[g]] += q
        demand = np.array([sum(c for _, c in q) for q in merged], float)
        for pattern, times in configurations(-distinct, demand, capacity):
            slots = [g for g, n in enumerate(pattern) for _ in range(n)]
            while times and slots and all(merged[g] for g in slots):
                # As many sequences as have the same real length in every slot.
                wanted = {g: slots.count(g) for g in slots}
                same = min(times, *(merged[g][0][1] // n for g, n in wanted.items()))
                takes: list[int] = []
                if same:
                    for g in slots:
                        takes.append(merged[g][0][0])
                        merged[g][0][1] -= same
                else:  # the lengths change within this one sequence
                    same = 1
                    for g in slots:
                        while merged[g] and not merged[g][0][1]:
                            merged[g].pop(0)
                        if merged[g]:
                            takes.append(merged[g][0][0])
                            merged[g][0][1] -= 1
                for g in wanted:
                    while merged[g] and not merged[g][0][1]:
                        merged[g].pop(0)
                offset = 0
                for n in takes:
                    place(n, same, sequences, offset)
                    offset += n
                give_back(capacity - offset, sequences, same)
                sequences, times = sequences + same, times - same

    levels = np.zeros(capacity + 2, bool)
    for space in room:
        levels[space] = bool(room[space])
    for n in [n for n in left if left[n]]:
        while left[n]:
            fits = np.flatnonzero(levels[n : capacity + 1])
            if not len(fits):
                count = -(-left[n] // (capacity // n))
                room[capacity].append((sequences, count))
                levels[capacity], sequences = True, sequences + count
                continue
            space = n + int(fits[0])
            first, count = room[space].pop()
            each = min(space // n, left[n])
            full = min(count, left[n] // each)
            for i in range(each):
                place(n, full, first, capacity - space + i * n)
            for rest, start, many in ((space - each * n, first, full), (space, first + full, count - full)):
                if rest and many:
                    room[rest].append((start, many))
                    levels[rest] = True
            levels[space] = bool(room[space])
    return np.array(sorted(runs), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = CAPACITY, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset``: the place of each piece in a sequence of ``capacity``.

    Lengths must lie between 1 and ``capacity``. Sequences are gapless and hold
    each piece whole. An empty table stays empty.
    """
    numbered = with_running_total(pieces.drop("sequence_id", "offset"), [length], None, "_nth")
    histogram = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}  # at most ``capacity`` rows
    if any(n is None or not 0 < n <= capacity for n in histogram):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    plan = plan_packing(histogram, capacity)
    keys = plan[:, 0] << 48 | plan[:, 1]
    kept = [f for f in numbered.schema.fields if f.name != "_nth"]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        value = lambda name: batch.column(batch.schema.get_field_index(name)).to_numpy(zero_copy_only=False).astype(np.int64)
        nth = value("_nth")
        row = plan[np.searchsorted(keys, value(length) << 48 | nth, side="right") - 1]
        columns = [batch.column(batch.schema.get_field_index(f.name)) for f in kept]
        return pa.RecordBatch.from_arrays([*columns, pa.array(row[:, 2] + nth - row[:, 1]), pa.array(row[:, 3])], names=[*(f.name for f in kept), "sequence_id", "offset"])

    return arrow_map(numbered, run, T.StructType([*kept]).add("sequence_id", "long").add("offset", "long"))


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str = DEFAULT_TOKENIZER, with_ids: bool = False) -> DataFrame:
    """The pieces of every document: its token ids and an end id, cut only where longer than ``capacity``.

    Null counts as empty text, which still has its end id. Columns: doc_id,
    piece, start, length, ids_crc32 (of the ids as little-endian 32-bit numbers)
    and, if wanted, the ids themselves.
    """
    end = np.array([END_OF_TEXT], "<u4").tobytes()
    schema = T.StructType([docs.schema["doc_id"]]).add("piece", "integer").add("start", "long").add("length", "long").add("ids_crc32", "long")
    if with_ids:
        schema = schema.add("ids", T.ArrayType(T.IntegerType()))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        codec, rows, at, pieces = encoder(tokenizer), [], [], []
        for i, ids in enumerate(codec.encode_many(batch.column(1).to_pylist())):
            ids += end
            for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                some = ids[start : start + 4 * capacity]
                at.append(i)
                rows.append((piece, start // 4, len(some) // 4, zlib.crc32(some)))
                if with_ids:
                    pieces.append(some)
        piece, start, length, crc = zip(*rows, strict=True)
        columns = [batch.column(0).take(pa.array(at)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
        if with_ids:
            ends = np.cumsum((0, *length), dtype="i4")
            columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(pieces), "<i4"))))
        return pa.RecordBatch.from_arrays(columns, names=schema.names)

    return arrow_map(docs.select("doc_id", "text"), run, schema)


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str = DEFAULT_TOKENIZER, with_ids: bool = False) -> DataFrame:
    """Tokenize every document and place its pieces in as few sequences as possible.

    Token ids are stored once and joined to the places, so that planning never moves them.
    """
    pieces = token_pieces(docs, capacity, tokenizer, with_ids)
    if not with_ids:
        return pack(stored(pieces, "pieces"), capacity)
    pieces = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    return pack(pieces.drop("ids"), capacity).join(pieces.select("row", "ids"), "row").drop("row")


def training_sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, doc_ids, ids): the tokens of each sequence, from pieces packed with their ids.

    ``doc_ids`` names the document of each piece, in order. A sequence has at
    most as many pieces as tokens, so its group is small.
    """
    pieces = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("pieces"))
    return pieces.select("sequence_id", F.col("pieces.doc_id").alias("doc_ids"), F.flatten("pieces.ids").alias("ids"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the tokens of all ``documents`` into sequences of at most 4096."""
    return pack_documents(table(spark, tables_dir, "documents"))
