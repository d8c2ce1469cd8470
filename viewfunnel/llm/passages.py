"""Removing long passages that stand in more than one place of a corpus.

A passage is a string of ``length`` bytes, and every byte goes that some
repeated passage covers.  Equal passages are found by sorting the suffixes that
begin with them, but no task could sort those of a whole corpus:

1. The least hash of all short strings inside a passage is its mark.  Equal
   passages have equal marks, and neighbouring passages mostly share theirs, so a
   text falls into few stretches of one mark each.
2. Stretches with equal text are repeated as a whole.  A mark that occurs once
   has no repeated passage.  Only the text of different stretches with the same
   mark is left to compare, and that of stretches that repeat themselves.
3. Each task sorts the suffixes of such stretches in two stages: those smaller
   than their successors directly, the others by scanning the buckets of first
   bytes.  Passages are repeated where neighbours have a common prefix of their
   length.

Stretches of one mark that would fill a task are split further, by a digest of
each whole passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewfunnel.llm.suffixes import BLOCK, common_starts, sorted_suffixes, string_hashes
from viewfunnel.session import materialize, share_package

# Bytes of text whose suffixes are sorted at once, and those one task gets.
SORTED_AT_ONCE = 4 << 20
PER_TASK = 4 << 20

# An odd factor that spreads hashes, so that the least of them are random.
SPREAD = np.uint64(0xD6E8FEB86659FD93)


def least_in_windows(numbers: np.ndarray, width: int) -> np.ndarray:
    """The least of the ``width`` numbers from each place on."""
    least, reach = numbers, 1
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    rest = width - reach
    return np.minimum(least[:-rest], least[rest:]) if rest else least


def stretches(text: bytes, length: int) -> np.ndarray:
    """Runs of passages with equal marks, one a row.

    Columns are the run's start, its number of passages, their mark, a hash of
    the run's whole text, and whether its passages may repeat each other.  Of two
    equal ones the first then holds a string with the hash that is the mark where
    the second no longer does, and the run goes on after that string.
    """
    if len(text) < length:
        return np.zeros((0, 5), "i8")
    short = 1 << max(length // 4, 1).bit_length() - 1
    width = length - short + 1
    hashes = string_hashes(np.frombuffer(text, "u1"), short) * SPREAD
    hashes = (hashes ^ (hashes >> np.uint64(32))) * SPREAD
    marks = least_in_windows(hashes, width)
    start = np.flatnonzero(np.concatenate([[True], marks[1:] != marks[:-1]]))
    count = np.diff(np.append(start, len(marks)))
    rows = np.zeros((len(start), 5), "i8")
    rows[:, 0], rows[:, 1], rows[:, 2] = start, count, marks[start].view("i8")
    places = zip(start.tolist(), (start + count + length - 1).tolist(), strict=True)
    rows[:, 3] = np.array([xxhash.xxh3_64_intdigest(text[at:end]) for at, end in places], "u8").view("i8")
    left_behind = (hashes[: len(marks)] == marks) & np.append(marks[1:] == marks[:-1], False)
    rows[:, 4] = np.logical_or.reduceat(left_behind, start)
    return rows


STRETCH = "id long, text_hash long, start long, count long, mark long, whole long, inner long"


def field_names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def marked_stretches(texts: DataFrame, length: int) -> DataFrame:
    """The stretches of all ``texts`` (``id, text_hash, body``)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((0, 5), "i8"), *[stretches(body.as_py(), length) for body in batch.column(2)]]
            owner = pa.array(np.repeat(np.arange(len(batch)), [len(rows) for rows in found[1:]]))
            columns = [batch.column(0).take(owner), batch.column(1).take(owner), *map(pa.array, np.concatenate(found).T.copy())]
            yield pa.RecordBatch.from_arrays(columns, field_names(STRETCH))

    return texts.mapInArrow(cut, STRETCH)


def repeated_in(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, which of its passages stand elsewhere in the pieces."""
    # Zeros behind the last piece give every suffix a full length to compare.
    text = np.frombuffer(b"".join(pieces) + bytes(length + 2 * BLOCK), "u1")
    ends = np.cumsum([len(piece) for piece in pieces])
    begins = np.zeros(len(text), bool)
    for end, piece in zip(ends.tolist(), pieces, strict=True):
        begins[end - len(piece) : end - length + 1] = True
    order = sorted_suffixes(text, begins, length)
    order = order[begins[order]]
    same = common_starts(text, order, length)
    repeated = np.zeros(len(text), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return [repeated[end - len(piece) : end - length + 1] for end, piece in zip(ends.tolist(), pieces, strict=True)]


def runs(flags: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and length of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype("i1")))
    return zip(edges[::2].tolist(), (edges[1::2] - edges[::2]).tolist(), strict=True)


PIECE = "id long, text_hash long, start long, copies long, mark long, large boolean, piece binary"
SPAN = "id long, text_hash long, start long, count long"


def cut_pieces(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The text of the stretches in ``wanted``, read from ``texts``."""
    lists = wanted.groupBy("id", "text_hash").agg(F.collect_list(F.struct("start", "count", "copies", "mark", "large")).alias("cuts"))
    lists = lists.select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), "cuts")
    held = texts.join(lists, (F.col("text_hash") == F.col("_hash")) & F.col("id").eqNullSafe(F.col("_id"))).drop("_id", "_hash")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [*[pa.int64()] * 5, pa.bool_(), pa.binary()]
        for batch in batches:
            rows = []
            for number, text_hash, body, cuts in zip(*batch.columns, strict=True):
                text, owner = body.as_py(), (number.as_py(), text_hash.as_py())
                for c in cuts.as_py():
                    piece = text[c["start"] : c["start"] + c["count"] + length - 1]
                    rows.append((*owner, c["start"], c["copies"], c["mark"], c["large"], piece))
            columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], field_names(PIECE))

    return held.mapInArrow(cut, PIECE)


def sorted_spans(pieces: DataFrame, tasks: int, length: int) -> DataFrame:
    """The repeated passages of pieces that occur once, by suffix sorting.

    Pieces with the same mark go to the same task and are sorted together.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None

        def found() -> pa.RecordBatch:
            repeated = repeated_in([row[-1] for row in held], length)
            spans = [
                (number, text_hash, start + at, count)
                for (number, text_hash, start, copies, *_), flags in zip(held, repeated, strict=True)
                if copies == 1
                for at, count in runs(flags)
            ]
            columns = list(zip(*spans, strict=True)) or [()] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], field_names(SPAN))

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if size >= SORTED_AT_ONCE and row[4] != last:
                    yield found()
                    held, size = [], 0
                held.append(row)
                size, last = size + len(row[-1]), row[4]
        if held:
            yield found()

    return pieces.repartition(tasks, "mark").sortWithinPartitions("mark").mapInArrow(compare, SPAN)


def digested_spans(pieces: DataFrame, length: int) -> DataFrame:
    """The repeated passages of pieces whose mark has too many of them."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, text_hash, start, _, _, _, piece in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                count = len(piece) - length + 1
                digests = b"".join([xxhash.xxh3_128_digest(piece[at : at + length]) for at in range(count)])
                halves = np.frombuffer(digests, "i8").reshape(-1, 2)
                places = [pa.array([value] * count, pa.int64()) for value in (number, text_hash)]
                columns = [*places, pa.array(np.arange(start, start + count)), *map(pa.array, halves.T.copy())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "text_hash", "start", "x", "y"])

    passages = pieces.mapInArrow(digest, "id long, text_hash long, start long, x long, y long").transform(materialize)
    repeated = passages.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return passages.join(repeated, ["x", "y"], "left_semi").select("id", "text_hash", "start", F.lit(1).cast("long").alias("count"))


def repeated_passages(texts: DataFrame, length: int) -> DataFrame:
    """Where passages of ``texts`` (``id, text_hash, body``) that stand in more than
    one place begin: ``id, text_hash, start, count`` for each run of them."""
    found = marked_stretches(texts, length).transform(materialize)
    place = F.min(F.struct("id", "text_hash", "start", "count")).alias("at")
    different = found.groupBy("mark", "whole").agg(F.count(F.lit(1)).alias("copies"), F.max("inner").alias("inner"), place).transform(materialize)
    size = F.sum(F.col("at.count") + length - 1)
    groups = different.groupBy("mark").agg(F.count(F.lit(1)).alias("n"), F.max("inner").alias("inner"), size.alias("size"))
    shared = groups.where("n > 1 OR inner = 1").transform(materialize)
    large = F.col("size") > SORTED_AT_ONCE
    wanted = different.join(shared.select("mark", large.alias("large")), "mark").select("at.*", "copies", "mark", "large")
    pieces = cut_pieces(texts, wanted, length).transform(materialize)
    total = shared.where(~large).agg(F.sum("size")).first()[0] or 0
    copied = found.join(different.where("copies > 1"), ["mark", "whole"], "left_semi").select("id", "text_hash", "start", "count")
    compared = sorted_spans(pieces.where("NOT large"), 1 + total // PER_TASK, length)
    return copied.union(compared).union(digested_spans(pieces.where("large"), length))


def drop_repeated_passages(docs: DataFrame, length: int = 400, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes, n_removed, n_spans`` (long) and ``kept`` (binary).

    Texts are compared as UTF-8 bytes.  A byte goes when a string of ``length``
    bytes around it also begins anywhere else, in the same text or another;
    strings never reach from one text into the next.  ``kept`` holds the
    remaining bytes, which may begin or end inside a character, and ``n_spans``
    counts the removed runs.  A NULL text counts as empty.  Rows repeated with
    the same text repeat each other.  Input columns with the names of the new
    ones are replaced.
    """
    share_package(docs.sparkSession)
    added = ["n_bytes", "n_removed", "n_spans", "kept"]
    body = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")
    texts = docs.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.xxhash64(body).alias("text_hash"), body.alias("body"))
    spans = repeated_passages(texts.where(F.length("body") >= length), length)
    lists = spans.groupBy(F.col("id").alias("_owner"), F.col("text_hash").alias("_of")).agg(F.collect_set(F.struct("start", "count")).alias("_spans"))
    kept = [c for c in docs.columns if c not in added]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], body.alias("_body"), F.col(f"`{doc_id}`").cast("long").alias("_id"), F.xxhash64(body).alias("_hash"))
    same = (F.col("_hash") == F.col("_of")) & F.col("_id").eqNullSafe(F.col("_owner"))
    joined = rows.join(lists, same, "left").select(*[F.col(f"`{c}`") for c in kept], "_body", "_spans")
    schema = joined.drop("_body", "_spans").selectExpr("*", "0L AS n_bytes", "0L AS n_removed", "0L AS n_spans", "X'' AS kept").schema

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = []
            for body, spans in zip(batch.column(len(kept)), batch.column(len(kept) + 1), strict=True):
                held, gone, at, parts = body.as_py(), 0, 0, []
                merged: list[list[int]] = []
                for start, end in sorted((s["start"], s["start"] + s["count"] + length - 1) for s in spans.as_py() or []):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([start, end])
                for start, end in merged:
                    parts.append(held[at:start])
                    at, gone = end, gone + end - start
                new.append((len(held), gone, len(merged), b"".join([*parts, held[at:]])))
            columns = list(zip(*new, strict=True)) or [()] * 4
            kinds = [pa.int64()] * 3 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]], schema.names)

    return joined.mapInArrow(remove, schema)
