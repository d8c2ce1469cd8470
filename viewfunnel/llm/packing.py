"""Packing documents into training sequences of a fixed number of tokens.

Documents are cut into pieces of at most one sequence, and each task packs its
pieces best-fit decreasing.  A lower bound from dual-feasible functions tells
how many sequences the task's pieces need at least; the surplus over it, and
the one sequence every task may leave part-full, go into another round in
which tasks exchange the pieces of their emptiest sequences and pack them
again, until one task holds what is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewfunnel.llm.tokens import shared_encoder
from viewfunnel.session import materialize, share_package

# Pieces one task packs.  Only their lengths and keys are held.
PIECES_PER_TASK = 100_000


def token_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, doc_id: str = "doc_id", text: str = "text", with_ids: bool = False
) -> DataFrame:
    """Documents as pieces: ``doc_id, piece, start, length, ids_crc32`` and, if asked
    for ``with_ids``, the ``ids`` themselves.

    A document is its text's ids and then ``end_id``; a NULL text counts as
    empty.  Only a document longer than ``capacity`` is cut, into full pieces
    and a last one that may be shorter.  ``start`` counts the document's ids
    before the piece; ``ids_crc32`` is the CRC-32 of the piece's ids as
    little-endian unsigned 32-bit integers.  Repeated rows give repeated
    pieces, and other columns are ignored.
    """
    spark = docs.sparkSession
    share_package(spark)
    shared = spark.sparkContext.broadcast(tokenizer)
    end = int(end_id).to_bytes(4, "little")
    fields = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + with_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared.value)
        for batch in batches:
            rows = []
            for number, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode(body.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((number, piece, at // 4, len(part) // 4, zlib.crc32(part), part))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = list(zip(*rows, strict=True)) or [()] * 6
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays[: len(fields)], fields)

    rows = docs.select(F.col(f"`{doc_id}`").cast("long"), F.col(f"`{text}`"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that pieces of these lengths need.

    For each cut-off up to half the capacity, pieces longer than the capacity
    less the cut-off count as full and those shorter than it as nothing.  Each
    of these functions is dual-feasible, so each sum is a bound.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    cut = np.arange(1, capacity // 2 + 1)
    full = (number[-1] - number[capacity - cut]) * capacity
    bounds = full + total[capacity - cut] - total[cut - 1]
    return int(-(-max(int(bounds.max()), int(total[-1])) // capacity))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack the longest first, each into the fullest sequence with room.

    Returns each piece's sequence and offset, and each sequence's free space.
    Open sequences are kept by their free space, and one integer has a bit for
    every amount that occurs, so the best fit is its lowest bit from the
    piece's length on.
    """
    place, offset = np.zeros(len(lengths), "i8"), np.zeros(len(lengths), "i8")
    free: list[int] = []
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            chosen = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, chosen = capacity, len(free)
            free.append(capacity)
        place[i], offset[i] = chosen, capacity - space
        left = free[chosen] = space - length
        if left:
            by_space[left].append(chosen)
            spaces |= 1 << left
    return place, offset, np.array(free, "i8")


def emptiest(free: np.ndarray, surplus: int, capacity: int) -> np.ndarray:
    """The sequences to give up: the emptiest ones, until their free space
    would hold the surplus and one sequence more."""
    order = np.argsort(-free, kind="stable")
    before = np.cumsum(free[order]) - free[order]
    chosen = np.zeros(len(free), bool)
    chosen[order[(before < (surplus + 1) * capacity) & (free[order] > 0)][: 2 * (surplus + 1)]] = True
    return chosen


def pack(pieces: DataFrame, capacity: int = 4096, length: str = "length", per_task: int = PIECES_PER_TASK) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.

    Every piece of 0 to ``capacity`` tokens gets one place; a sequence's pieces
    follow one another from offset 0 without gaps.  Sequence ids are unique
    but not consecutive.  Input columns of these names are replaced.  An empty
    table gives an empty one; a longer piece is an error.
    """
    kept = pieces.drop("sequence_id", "offset")
    schema = kept.selectExpr("*", "0L AS sequence_id", "0L AS offset", "false AS _open").schema
    closed = []
    left = kept.transform(materialize)
    while True:
        tasks = max(1, -(-left.count() // per_task))
        packing_round = len(closed)

        def packed(batches: Iterator[pd.DataFrame], last: bool = tasks == 1, turn: int = packing_round) -> Iterator[pd.DataFrame]:
            held = [batch for batch in batches if len(batch)]
            if not held:
                return
            rows = pd.concat(held, ignore_index=True)
            lengths = rows[length].to_numpy("i8")
            place, offset, free = best_fit(lengths, capacity)
            reopened = np.zeros(len(free), bool)
            if not last:
                reopened = emptiest(free, len(free) - fewest_bins(lengths, capacity), capacity)
            task = TaskContext.get().partitionId()
            yield rows.assign(sequence_id=(turn << 56) + (task << 32) + place, offset=offset, _open=reopened[place])

        done = left.repartition(tasks).mapInPandas(packed, schema).transform(materialize)
        closed.append(done.where(~F.col("_open")).drop("_open"))
        if tasks == 1:
            return reduce(DataFrame.unionByName, closed)
        left = done.where("_open").select(*kept.columns)


def packed_sequences(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` as training sequences: ``sequence_id, length, ids, documents``.

    ``ids`` are little-endian unsigned 32-bit integers.  ``documents`` tells whose
    they are, in order: ``offset, doc_id, piece, length``.  Sequences are packed
    from the lengths alone, and ids are shuffled once, to their sequence.
    Repeated rows stand in the sequences as often as they are given, and an
    empty table gives an empty one.
    """
    cut = token_pieces(docs, tokenizer, end_id, capacity, doc_id, text, with_ids=True)
    pieces = cut.withColumn("row", F.monotonically_increasing_id()).transform(materialize)
    placed = pack(pieces.select("row", "length"), capacity).select("row", "sequence_id", "offset")
    own = F.struct("offset", "doc_id", "piece", "length", "ids")
    gathered = pieces.join(placed, "row").groupBy("sequence_id").agg(F.array_sort(F.collect_list(own)).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return gathered.select(
        "sequence_id",
        (F.length(joined) / 4).cast("int").alias("length"),
        joined.alias("ids"),
        F.transform("parts", lambda part: part.dropFields("ids")).alias("documents"),
    )
