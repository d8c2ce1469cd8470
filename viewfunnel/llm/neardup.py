"""Near-duplicate documents by word shingles.

Documents become sets of hashed word shingles.  Equal sets are merged first,
so copies cost nothing afterwards.  MinHash bands then bring similar sets
together, and within a band's bucket signatures are compared in batches: after
each batch a pair is dropped once its similarity is too unlikely to reach the
threshold, given the matches so far.  What survives forms families, in which
the full sets are compared exactly.  Both comparisons yield links that span a
group instead of all its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewfunnel.operators.components import connected_components
from viewfunnel.session import materialize, share_package

# At a similarity of 0.8 one pair in 150,000 shares none of 30 bands of 5.
BANDS = 30
ROWS = 5
HASHES = BANDS * ROWS
BATCH = 30

# The chance of dropping a pair that does reach the threshold.
MISS = 1e-4

# Signatures compared in one task, and hashed shingles.  Larger groups are cut
# into blocks, and every two blocks meet in a task of their own.
BUCKET_BLOCK = 5000
FAMILY_BLOCK = 8_000_000

_random = np.random.default_rng(7)
FACTORS = _random.integers(1, 1 << 63, HASHES, dtype="u8") * 2 + 1
TERMS = _random.integers(0, 1 << 63, HASHES, dtype="u8")
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype="u8")


class WordHashes(dict):
    """Hashes of the words met so far; starts anew when it grows large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingles(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """The sorted distinct hashes of a text's ``size``-word shingles.

    A to Z are lower-cased.  A text with fewer words has one shingle, all of
    it; one without words has none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.array([], dtype="u8")
    words = np.fromiter(map(hashes.__getitem__, found), "u8", len(found))
    width = min(size, len(words))
    mixed = np.full(len(words) - width + 1, width, dtype="u8")
    for k in range(width):
        mixed = (mixed ^ words[k : len(words) - width + 1 + k]) * MIX[0]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed * MIX[1])


def signature(items: np.ndarray) -> np.ndarray:
    """The least value of the set under each of ``HASHES`` hash functions."""
    least = np.full(HASHES, np.iinfo("u8").max, dtype="u8")
    for at in range(0, len(items), 2048):
        part = items[at : at + 2048, None] * FACTORS + TERMS
        np.minimum(least, part.min(axis=0), out=least)
    return least


def fewest_matches(threshold: float, miss: float = MISS) -> list[tuple[int, int]]:
    """After how many hashes a pair needs how many matches to stay.

    With every similarity equally likely beforehand, the matches among the
    first ``n`` hashes give a Beta distribution of the similarity.  A pair
    goes when less than ``miss`` of it lies at the threshold or above.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    needed = []
    for n in range(BATCH, HASHES + 1, BATCH):
        for matches in range(n + 1):
            log = matches * np.log(grid) + (n - matches) * np.log1p(-grid)
            density = np.exp(log - log.max())
            if density[grid >= threshold].sum() >= miss * density.sum():
                needed.append((n, matches))
                break
    return needed


def spanning(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect what is connected among ``count`` items.

    ``linked(i, others)`` tells which of ``others`` item ``i`` links to.  Items
    already reached are not compared again, so a group of copies takes a
    number of comparisons in proportion to its size.
    """
    left = np.arange(count)
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            i = reached.pop()
            hit = linked(i, left)
            for j in left[hit].tolist():
                yield i, j
                reached.append(j)
            left = left[~hit]


def likely_links(signatures: np.ndarray, needed: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Links between signatures that pass every batch of hashes."""

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        hit = np.zeros(len(others), bool)
        alive, matches, start = np.arange(len(others)), np.zeros(len(others), "i4"), 0
        for n, least in needed:
            matches = matches + (signatures[others[alive], start:n] == signatures[i, start:n]).sum(axis=1)
            stay = matches >= least
            alive, matches, start = alive[stay], matches[stay], n
        hit[alive] = True
        return hit

    return spanning(len(signatures), linked)


def exact_links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links between sets whose intersection is at least ``percent`` of their
    union, counted over an index from shingles to sets."""
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    owners_by_id = owners[np.argsort(ids, kind="stable")]
    ends = np.cumsum(np.bincount(ids))
    firsts = np.concatenate([[0], np.cumsum(sizes)])

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        own = ids[firsts[i] : firsts[i + 1]]
        holders = [owners_by_id[(ends[k - 1] if k else 0) : ends[k]] for k in own.tolist()]
        common = np.bincount(np.concatenate(holders), minlength=len(sets))[others]
        return 100 * common >= percent * (sizes[i] + sizes[others] - common)

    return spanning(len(sets), linked)


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
    """The groups of a partition sorted by its first column, one at a time."""
    held: dict[str, list] = {}
    key = None
    for batch in batches:
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        columns = {name: batch.column(name).to_pylist() for name in batch.schema.names[1:]}
        for start, end in zip(cuts, cuts[1:], strict=False):
            if start == end:
                continue
            if held and keys[start] != key:
                yield held
                held = {}
            key = keys[start]
            for name, values in columns.items():
                held.setdefault(name, []).extend(values[start:end])
    if held:
        yield held


def edges_of(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*pairs, strict=True) if pairs else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def in_blocks(rows: DataFrame, key: str, blocks: Column) -> DataFrame:
    """``rows`` with ``_group``: one per ``key``, or where it needs several
    blocks, one for every two of them, with the rows of both."""
    own = F.pmod(F.xxhash64("id", F.lit("block")), blocks).cast("int")
    met = F.transform(F.sequence(F.lit(0), (blocks - 1).cast("int")), lambda j: F.xxhash64(F.col(key), F.least(own, j), F.greatest(own, j)))
    return rows.withColumn("_group", F.explode(met))


def shingle_table(docs: DataFrame, size: int, doc_id: str, text: str) -> DataFrame:
    """``id, n_shingles, same, bands, signature`` of every document; ``same`` is
    equal for equal sets and NULL for empty ones."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for number, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                items = shingles(body.as_py(), size, hashes)
                if not len(items):
                    rows.append((number, 0, None, None, None))
                    continue
                least = signature(items)
                bands = [xxhash.xxh64_intdigest(part.tobytes(), seed=k) >> 1 for k, part in enumerate(least.reshape(BANDS, ROWS))]
                same = hashlib.blake2b(items.tobytes(), digest_size=16).digest()
                rows.append((number, len(items), same, bands, (least >> np.uint64(48)).astype("<u2").tobytes()))
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            names = ["id", "n_shingles", "same", "bands", "signature"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(described, "id long, n_shingles long, same binary, bands array<long>, signature binary")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's group: ``doc_id, n_shingles, component_id, kept``.

    Documents whose sets of ``size``-word shingles have an intersection of at
    least ``percent`` of their union are linked.  ``component_id`` is the
    smallest id reachable over links and ``kept`` marks the document with that
    id.  A NULL text or one without words is linked with nothing.  Repeated
    rows each give a row; rows with one id count as linked.  A row without an
    id is kept and has no component.  Other columns are ignored.
    """
    share_package(docs.sparkSession)
    described = shingle_table(docs, size, doc_id, text).transform(materialize)
    usable = described.where("id IS NOT NULL AND same IS NOT NULL")
    merged = usable.groupBy("same").agg(F.min("id").alias("first")).transform(materialize)
    sets = usable.join(merged, (usable.same == merged.same) & (usable.id == merged["first"]), "left_semi")

    needed = fewest_matches(percent / 100)

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches):
            signatures = np.frombuffer(b"".join(group["signature"]), "<u2").reshape(-1, HASHES)
            ids = group["id"]
            yield edges_of([(ids[i], ids[j]) for i, j in likely_links(signatures, needed)])

    keys = sets.select("id", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = in_blocks(keys.join(shared, "band"), "band", F.ceil(F.col("n") / BUCKET_BLOCK)).select("_group", "id")
    buckets = met.join(sets.select("id", "signature"), "id").select("_group", "id", "signature")
    sorted_buckets = buckets.repartition("_group").sortWithinPartitions("_group")
    families = connected_components(sorted_buckets.mapInArrow(likely, "a long, b long").distinct().transform(materialize))
    families = families.transform(materialize)

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for group in groups(batches):
            ids = group["id"]
            found = exact_links([shingles(body, size, hashes) for body in group["text"]], percent)
            yield edges_of([(ids[i], ids[j]) for i, j in found])

    members = families.join(sets.select(F.col("id").alias("node"), "n_shingles"), "node")
    weights = members.groupBy("label").agg(F.ceil(F.sum("n_shingles") / FAMILY_BLOCK).alias("blocks"))
    placed = in_blocks(members.join(weights, "label").withColumnRenamed("node", "id"), "label", F.col("blocks")).select("_group", "id")
    texts = docs.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text")).where("text IS NOT NULL")
    sorted_texts = placed.join(texts, "id").select("_group", "id", "text").repartition("_group").sortWithinPartitions("_group")
    links = sorted_texts.mapInArrow(confirmed, "a long, b long")
    # Rows that share an id are one document, whatever their texts.
    repeated = usable.join(merged, "same").select(F.col("id").alias("a"), F.col("first").alias("b")).where("a <> b")
    found = connected_components(links.union(repeated).distinct().transform(materialize)).toDF("id", "label")
    component = F.when(F.col("id").isNotNull(), F.coalesce("label", "id"))
    return described.select("id", "n_shingles").join(found, "id", "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
