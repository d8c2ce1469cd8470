"""Drawing the documents that look most like a target corpus.

Documents are compared by hashed features: their words and pairs of words fall
into a fixed number of buckets.  A bucket gains what it is more frequent in the
target than in the corpus; a document's weight is its features' mean gain.
Gumbel noise on the weights turns the highest scores into a random draw by
importance.

The lowest score that is still drawn is found without sorting the corpus: in
each round every partition gives the median of its remaining keys, and the
median of those, weighted by how many keys each stands for, splits the rest so
that a quarter at least is out.  Only the winners are sorted.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from viewfunnel.llm.ordering import numbered
from viewfunnel.session import materialize, share_package

BUCKETS = 10_000

# Words are made of digits, Latin letters and everything beyond ASCII.  This
# table lower-cases A to Z and turns all other characters into spaces.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

# So few remaining keys are ranked on the driver; more go through another round.
RANKED_AT_ONCE = 10_000

ADDED = ("n_words", "n_features", "weight", "score")


def feature_buckets(text: bytes | None, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """A text's number of words, and the bucket of each word and each pair."""
    words = text.translate(FOLDED).split() if text else []
    single = list(map(crc32, words))
    # The checksum of "a b" goes on from that of "a".
    pairs = map(crc32, [b" " + word for word in words[1:]], single)
    hashes = np.fromiter(single, "i8", len(words)), np.fromiter(pairs, "i8", max(len(words) - 1, 0))
    return len(words), np.concatenate(hashes) % buckets


def bucket_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``docs`` fall into each bucket.

    Each task adds its documents up first, so that at most one row per task
    and bucket is shuffled and one per bucket comes to the driver.
    """
    share_package(docs.sparkSession)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, "i8")
        for batch in batches:
            for body in batch.column(0):
                totals += np.bincount(feature_buckets(body.as_py(), buckets)[1], minlength=buckets)
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"bucket": found, "n": totals[found]})

    parts = docs.select(F.col(f"`{text}`").cast("binary")).mapInArrow(counted, "bucket long, n long")
    counts = np.zeros(buckets, "i8")
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more frequent each bucket is
    in the target, with one feature added everywhere."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    pairs = zip(corpus.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in pairs], "i8")


def noise(seed: int, doc_id: int | None) -> int:
    """A thousand times a Gumbel variate that depends on seed and id alone."""
    share = (int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
    return math.floor(-1000 * math.log(-math.log(share)))


def importance_scores(
    docs: DataFrame, target: DataFrame, keep: list[str] | None = None, seed: int = 7, doc_id: str = "doc_id", text: str = "text", buckets: int = BUCKETS
) -> DataFrame:
    """``docs`` with ``n_words, n_features, weight, score`` (all long).

    ``target`` needs a column ``text`` of the same name; ``keep`` lists the
    columns of ``docs`` to return, all by default.  A NULL or empty text has no
    features and the weight 0; a NULL id draws the same noise wherever it
    stands.  Repeated rows each give a row.  Input columns with the names of
    the new ones are replaced.
    """
    share_package(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, text, buckets), bucket_counts(target, text, buckets))
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ADDED]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for number, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                n_words, found = feature_buckets(body.as_py(), buckets)
                weight = int(gains[found].sum()) // max(len(found), 1)
                rows.append((n_words, len(found), weight, weight + noise(seed, number)))
            new = np.array(rows, "i8").reshape(-1, len(ADDED))
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], *map(pa.array, new.T.copy())], [*kept, *ADDED])

    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("_id"), F.col(f"`{text}`").cast("binary").alias("_text"), *[F.col(f"`{c}`") for c in kept])
    schema = StructType([*rows.schema.fields[2:], *[StructField(name, LongType()) for name in ADDED]])
    return rows.mapInArrow(scored, schema)


def middle(keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The median row of ``keys`` in lexicographic order, each row counting as
    often as its weight says."""
    order = np.lexsort(keys.T[::-1])
    reached = np.cumsum(weights[order])
    return keys[order[np.searchsorted(reached, (reached[-1] + 1) // 2)]]


def cutoff_key(keys: DataFrame, wanted: int, at_once: int = RANKED_AT_ONCE) -> tuple[int, ...] | None:
    """The ``wanted``-th smallest row of ``keys``, whose columns are long and never
    NULL and whose rows all differ; None if none is wanted.

    Each round reads what the last one left and writes what is still open, so
    all rounds together read a few times the keys.
    """
    if wanted < 1:
        return None
    names = keys.columns

    def medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1) for batch in batches if len(batch)]
        if parts:
            held = np.concatenate(parts)
            found = middle(held, np.ones(len(held), "i8"))
            yield pa.RecordBatch.from_arrays([pa.array([int(x)]) for x in (*found, len(held))], [*names, "_n"])

    def key(values: list[Column]) -> Column:
        return F.struct(*[value.alias(name) for name, value in zip(names, values, strict=True)])

    left, size = keys, keys.count()
    while size > at_once:
        found = np.array(left.mapInArrow(medians, ", ".join(f"{name} long" for name in [*names, "_n"])).collect(), "i8")
        pivot = [int(x) for x in middle(found[:, :-1], found[:, -1])]
        low = key([F.col(name) for name in names]) <= key([F.lit(x).cast("long") for x in pivot])
        lower = left.where(low).count()
        if lower == wanted:
            return tuple(pivot)
        if lower > wanted:
            left, size = left.where(low), lower
        else:
            left, size, wanted = left.where(~low), size - lower, wanted - lower
        left = left.transform(materialize)
    return tuple(sorted(map(tuple, left.collect()))[wanted - 1])


def draw(scored: DataFrame, percent: int = 25, fewest_words: int = 20, doc_id: str = "doc_id", at_once: int = RANKED_AT_ONCE) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3 for the drawn rows by falling score,
    NULL for the others.

    Drawn are ``percent`` of the rows with at least ``fewest_words`` words,
    rounded down.  Ties go to the smaller id, NULL last.  Among rows repeated
    with one id it is open which are drawn, but not how many.  An input column
    ``rank`` is replaced.
    """
    rows = scored.drop("rank").withColumn("_row", F.monotonically_increasing_id()).transform(materialize)
    long_enough = F.col("n_words") >= fewest_words
    wanted = percent * rows.where(long_enough).count() // 100
    number = F.col(f"`{doc_id}`").cast("long")
    order = {"_lower": -F.col("score"), "_unknown": number.isNull().cast("long"), "_id": F.coalesce(number, F.lit(0)), "_row": F.col("_row")}
    keys = rows.where(long_enough).select(*[value.alias(name) for name, value in order.items()])
    last = cutoff_key(keys, wanted, at_once)
    if last is None:
        return rows.drop("_row").withColumn("rank", F.lit(None).cast("long"))
    own = F.struct(*[value.alias(name) for name, value in order.items()])
    drawn = long_enough & (own <= F.struct(*[F.lit(x).cast("long").alias(name) for name, x in zip(order, last, strict=True)]))
    winners = numbered(rows.where(drawn), list(order.values())).withColumn("rank", F.col("_number") + 1).drop("_number")
    return winners.unionByName(rows.where(~drawn).withColumn("rank", F.lit(None).cast("long"))).drop("_row")
