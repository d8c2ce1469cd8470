"""Short codes for embedding vectors by product quantization.

Vectors are cut into equal parts, and every part is replaced by the number of
the nearest entry in its position's codebook.  Codebooks are trained over the
whole table: tasks assign parts and add them up, and only sums per entry leave
them.

The nearest entry is found by Orchard's search.  Every entry has a list of the
others sorted by their distance from it.  The search walks along the list of the
best entry so far, jumps to another list when it finds a better one, skips
entries it has seen, and stops where the list is further away than twice the
current distance: nothing beyond can be nearer.

All arithmetic is on integers, so results don't depend on the order of sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewfunnel.session import materialize, share_package

# Components are multiplied by this and rounded down.
SCALE = 256


class Codebook:
    """The entries of one part position with their neighbour lists."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        between = ((entries[:, None] - entries[None]) ** 2).sum(2)
        self.order = np.argsort(between, axis=1, kind="stable")
        self.away = np.take_along_axis(between, self.order, 1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry, the first of equally near ones, and its
        squared distance.  All points take a step at a time."""
        count = len(self.entries)
        best = np.zeros(len(points), "i8")
        distance = ((points - self.entries[0]) ** 2).sum(1)
        seen = np.zeros((len(points), count), bool)
        seen[:, 0] = True
        step = np.zeros(len(points), "i8")
        walking = np.arange(len(points))
        while len(walking):
            walking = walking[step[walking] < count]
            # Squared distances: twice as far is four times as much.
            walking = walking[self.away[best[walking], step[walking]] <= 4 * distance[walking]]
            entry = self.order[best[walking], step[walking]]
            step[walking] += 1
            new = ~seen[walking, entry]
            point, entry = walking[new], entry[new]
            seen[point, entry] = True
            found = ((points[point] - self.entries[entry]) ** 2).sum(1)
            better = (found < distance[point]) | ((found == distance[point]) & (entry < best[point]))
            point = point[better]
            best[point], distance[point], step[point] = entry[better], found[better], 0
        return best, distance


def whole_vectors(vectors: DataFrame, embedding: str = "embedding") -> DataFrame:
    """Rows whose vector is there and holds finite numbers only."""

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return vectors.where(F.coalesce(F.forall(F.col(f"`{embedding}`"), finite), F.lit(False)))


def as_integers(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays as a matrix of scaled integers."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype("f8")
    return np.floor(flat * SCALE).astype("i8").reshape(len(column), -1)


def first_codebooks(vectors: DataFrame, parts: int, entries: int, vec_id: str, embedding: str) -> np.ndarray:
    """The vectors with the smallest ids (NULL last), cut into parts: position,
    entry, component."""
    chosen = vectors.select(F.col(f"`{vec_id}`").alias("id"), F.col(f"`{embedding}`").alias("vector"))
    rows = chosen.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()
    matrix = as_integers(pa.array([row.vector for row in rows], pa.list_(pa.float64())))
    if matrix.shape[1] % parts:
        raise ValueError(f"vectors of {matrix.shape[1]} components can't be cut into {parts} equal parts")
    return matrix.reshape(len(rows), parts, -1).transpose(1, 0, 2)


def improved(vectors: DataFrame, books: np.ndarray, embedding: str) -> np.ndarray:
    """Codebooks whose entries are the means of the parts nearest to them,
    rounded down; entries without any stay as they are."""
    parts, entries, width = books.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [Codebook(book) for book in books]
        # Behind an entry's components stands the number of its parts.
        sums = np.zeros((parts, entries, width + 1), "i8")
        for batch in batches:
            points = as_integers(batch.column(0)).reshape(len(batch), parts, width) if len(batch) else np.zeros((0, parts, width), "i8")
            for position, book in enumerate(held):
                nearest, _ = book.nearest(points[:, position])
                np.add.at(sums[position, :, :width], nearest, points[:, position])
                sums[position, :, width] += np.bincount(nearest, minlength=entries)
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"cell": cells, "total": sums.ravel()[cells]})

    totals = np.zeros(parts * entries * (width + 1), "i8")
    found = vectors.select(F.col(f"`{embedding}`")).mapInArrow(summed, "cell long, total long")
    # One row per number in the codebooks, however many vectors there are.
    for row in found.groupBy("cell").agg(F.sum("total").alias("total")).collect():
        totals[row.cell] = row.total
    totals = totals.reshape(parts, entries, width + 1)
    used = totals[:, :, width:]
    return np.where(used > 0, totals[:, :, :width] // np.maximum(used, 1), books)


def train_codebooks(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, vec_id: str = "vec_id", embedding: str = "embedding"
) -> np.ndarray | None:
    """Codebooks for ``vectors``: an array by position, entry and component.

    Rows without a whole vector don't count; if none is left there are no
    codebooks.  Fewer vectors than ``entries`` give as many entries.  All
    vectors must have the same length, a multiple of ``parts``.
    """
    share_package(vectors.sparkSession)
    whole = whole_vectors(vectors, embedding)
    if whole.isEmpty():
        return None
    books = first_codebooks(whole, parts, entries, vec_id, embedding)
    for _ in range(rounds):
        books = improved(whole, books, embedding)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray | None, keep: list[str], embedding: str = "embedding") -> DataFrame:
    """The columns ``keep`` of all rows with a whole vector, and their ``code`` and
    ``error``.

    The code has two hexadecimal digits per part, the number of its entry from
    0; the error is the sum of the parts' squared distances.  Repeated rows
    each give a row.
    """
    share_package(vectors.sparkSession)
    rows = whole_vectors(vectors, embedding).select(F.col(f"`{embedding}`").alias("_vector"), *[F.col(f"`{c}`") for c in keep])
    schema = rows.drop("_vector").selectExpr("*", "'' AS code", "0L AS error").schema

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [Codebook(book) for book in books]
        for batch in batches:
            if not len(batch):
                continue
            points = as_integers(batch.column(0)).reshape(len(batch), len(held), -1)
            found = [book.nearest(points[:, position]) for position, book in enumerate(held)]
            codes = np.stack([nearest for nearest, _ in found], axis=1).astype("u1")
            errors = sum(distance for _, distance in found)
            new = [pa.array([code.tobytes().hex() for code in codes]), pa.array(errors)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *new], schema.names)

    return rows.mapInArrow(encoded, schema) if books is not None else vectors.sparkSession.createDataFrame([], schema)


def with_label_error(codes: DataFrame, label: str = "label") -> DataFrame:
    """``codes`` with ``label_error``, the errors of all rows with the same label
    added up; rows without a label count as one label."""
    stored = codes.transform(materialize)
    sums = stored.groupBy(F.col(f"`{label}`").alias("_label")).agg(F.sum("error").alias("label_error"))
    return stored.join(sums, F.col(f"`{label}`").eqNullSafe(F.col("_label"))).drop("_label")
