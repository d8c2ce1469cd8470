"""Removing lines that repeat, or nearly repeat, earlier lines of a corpus.

Equal lines are found by hash.  How many edits apart lines may be otherwise
grows with their length.  Lines near each other share an anchor, a short string
chosen by its content.  Only lines that meet at one are compared: first how often
they have each letter, then with an edit distance that stops at the allowed edits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, NumericType, StructField, StructType

from viewfunnel.llm import anchors
from viewfunnel.llm.text import WORD
from viewfunnel.operators.keys import keep_keys
from viewfunnel.session import materialize, share_package

# Shorter lines, such as headings and list marks, may repeat.
SHORTEST = 10

# The most hashes of lines that meet another sent whole to every task, about 30
# MB; more of them are joined by a shuffle.
MET_LINES_SENT = 1_000_000

# Characters of text whose anchors meet in one group, about 4 MB of them.
CHARACTERS_A_BUCKET = 2_500_000


def allowed_edits(length: Column, edits: int, percent: int) -> Column:
    """How far apart lines may be of which the shorter has this length."""
    return F.greatest(F.lit(edits), F.floor(length * percent / 100).cast("int"))


def meeting_lines(lines: DataFrame, edits: int, percent: int, every: bool = False) -> DataFrame:
    """Pairs of lines (``a, line, rank``) that may be near each other: ``x, y``,
    the lower halves of their ``a``.  See ``anchor_pairs`` for the ranks.
    """
    share_package(lines.sparkSession)
    characters = lines.agg(F.sum(F.length("line"))).first()[0] or 0
    buckets = max(32, characters // CHARACTERS_A_BUCKET)
    pack = anchors.packed_anchors(buckets, SHORTEST, edits, percent)

    def meet(table: pa.Table) -> pa.Table:
        packed = zip(table.column("anchors").to_pylist(), table.column("count").to_pylist(), strict=True)
        found = np.concatenate([anchors.unsqueeze(*part) for part in packed])
        return pa.table({"pair": anchors.anchor_pairs(found, SHORTEST, edits, percent, every)})

    packed = lines.select("a", "line", "rank").mapInArrow(pack, "bucket int, count int, anchors binary")
    pairs = packed.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(meet, "pair long").distinct()
    return pairs.select(F.shiftrightunsigned("pair", 32).alias("x"), F.col("pair").bitwiseAND(0xFFFFFFFF).alias("y")).transform(materialize)


def confirmed_lines(lines: DataFrame, pairs: DataFrame, edits: int, percent: int) -> DataFrame:
    """The distinct lines (``a, b``) that are near an earlier one of ``pairs``."""
    tag = F.col("a").bitwiseAND(0xFFFFFFFF)
    met = pairs.select(F.explode(F.array("x", "y")).alias("tag"))
    found = keep_keys(lines.withColumn("tag", tag), met, "tag", MET_LINES_SENT)
    distinct = found.groupBy("a", "b", "tag").agg(F.min("place").alias("place"), F.min("line").alias("line"))
    schema = StructType([*distinct.schema.fields, StructField("letters", ArrayType(IntegerType()))])
    text = distinct.mapInArrow(anchors.letter_counts, schema).transform(materialize)
    short = text.select("tag", F.struct("a", "b", "place", F.length("line").alias("length"), "letters").alias("of"))
    both = pairs.join(short.select(F.col("tag").alias("x"), F.col("of").alias("one")), "x").join(short.select(F.col("tag").alias("y"), F.col("of").alias("other")), "y")
    is_later = F.col("one.place") > F.col("other.place")
    directed = both.select(F.when(is_later, F.col("one")).otherwise(F.col("other")).alias("later"), F.when(is_later, F.col("other")).otherwise(F.col("one")).alias("earlier"))
    allowed = allowed_edits(F.least("later.length", "earlier.length"), edits, percent)
    changed = F.aggregate(F.zip_with("later.letters", "earlier.letters", lambda n, m: F.abs(n - m)), F.lit(0), lambda total, n: total + n)
    likely = directed.where((F.abs(F.col("later.length") - F.col("earlier.length")) <= allowed) & (changed <= 2 * allowed))
    ids = likely.select(F.col("later.a").alias("a"), F.col("later.b").alias("b"), F.col("earlier.a").alias("c"), F.col("earlier.b").alias("d"))
    # A semi-join stops at the first line that is near.
    line = text.select("a", "b", "line")
    others = ids.join(line.select(F.col("a").alias("c"), F.col("b").alias("d"), F.col("line").alias("other")), ["c", "d"]).alias("others")
    allowed = allowed_edits(F.least(F.length("line"), F.length("other")), edits, percent)
    is_near = F.call_function("levenshtein", F.col("line"), F.col("other"), allowed) >= 0
    condition = (F.col("own.a") == F.col("others.a")) & (F.col("own.b") == F.col("others.b")) & is_near
    return line.alias("own").join(others, condition, "left_semi").select("a", "b").transform(materialize)


def near_lines(lines: DataFrame, edits: int, percent: int) -> DataFrame:
    """The distinct lines of ``lines`` (``a, b, place, rank, line``) that have
    another one near them at an earlier place: their ``a, b``.

    Where many lines meet, each is first compared with an early one only.  Those
    that are not near it are then compared with all others they meet.
    """
    pairs = meeting_lines(lines, edits, percent)
    near = confirmed_lines(lines, pairs.where("x <> y"), edits, percent)
    crowd = pairs.where("x = y").select(F.col("x").alias("tag"))
    if crowd.isEmpty():
        return near
    crowded = keep_keys(lines.withColumn("tag", F.col("a").bitwiseAND(0xFFFFFFFF)), crowd, "tag", MET_LINES_SENT)
    known = near.select("a", "b", F.lit(True).alias("known"))
    rank = F.when(F.col("known"), 0).otherwise(1)
    still_open = crowded.join(known, ["a", "b"], "left").withColumn("rank", rank).select(*lines.columns).transform(materialize)
    rest = confirmed_lines(still_open, meeting_lines(still_open, edits, percent, every=True), edits, percent)
    return near.union(rest).distinct()


def early_rank(docs: DataFrame, doc_id: str) -> Column:
    """A number up to 201 that grows with a numeric document id; 0 for others.

    It only helps to choose early lines, so it need not tell all ids apart.
    """
    if not isinstance(docs.schema[doc_id].dataType, NumericType):
        return F.lit(0)
    number = F.col(f"`{doc_id}`").cast("double")
    least, most = docs.where(~F.isnan(number)).agg(F.min(number), F.max(number)).first()
    if least is None or least == most:
        return F.lit(0)
    return F.coalesce(F.width_bucket(number, F.lit(least), F.lit(most), F.lit(200)).cast("int"), F.lit(0))


def drop_repeated_lines(docs: DataFrame, edits: int = 1, percent: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the lines that an earlier line repeats: all columns, and
    ``lines_removed``.

    Lines end at a line feed.  Of equal lines the first stays, in order of
    ``doc_id`` (NULL first) and place in the text; a line also goes when an
    earlier one is near it: as many insertions, deletions and replacements of
    characters apart as ``percent`` of the shorter line's length, or ``edits`` if
    that is more.  Lines shorter than
    ``SHORTEST`` characters or without a word stay.  Other lines and their order
    are untouched; a text may become empty.  A NULL text stays NULL with 0
    removed.  Rows equal in id and text count as one document and lose the
    same lines.  An input column ``lines_removed`` is replaced.
    """
    rows = docs.drop("lines_removed").withColumn("_a", F.xxhash64(F.col(f"`{doc_id}`"), F.col(f"`{text}`")))
    split = rows.select(F.col(f"`{doc_id}`").alias("id"), "_a", early_rank(docs, doc_id).alias("rank"), F.posexplode(F.split(F.col(f"`{text}`"), "\n")).alias("at", "line"))
    lines = split.where((F.length("line") >= SHORTEST) & F.col("line").rlike(WORD)).select(
        F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"), F.struct("id", "_a", "at").alias("place"), "rank", "line"
    )
    near = near_lines(lines, edits, percent).withColumn("near", F.lit(True)).transform(materialize)
    places = lines.select("a", "b", "place")
    firsts = places.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first")).join(near, ["a", "b"], "left")
    repeated = places.join(firsts.where("n > 1 OR near"), ["a", "b"]).where("near OR place <> first")
    removed = repeated.groupBy("place.id", "place._a").agg(F.collect_set("place.at").alias("_removed"))
    removed = removed.select(F.col("id").alias("_id"), F.col("_a").alias("_key"), "_removed")
    found = rows.join(removed, (F.col("_a") == F.col("_key")) & F.col(f"`{doc_id}`").eqNullSafe(F.col("_id")), "left").withColumn("_lines", F.split(F.col(f"`{text}`"), "\n"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_removed"))
    shorter = F.array_join(F.transform(kept, lambda i: F.get(F.col("_lines"), i)), "\n")
    return found.select(
        *[F.coalesce(shorter, F.col(f"`{c}`")).alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns if c != "lines_removed"],
        F.coalesce(F.size("_removed"), F.lit(0)).alias("lines_removed"),
    )
