"""Shards of equal document counts that keep linked documents together.

Documents that share a link value (by default: the same text) should share a
shard.  They begin in shards chosen by hash, and balanced label propagation
moves them: in each round every document looks for the shard that holds most of
its neighbours and goes there, as far as the shard's quota has places left or
others want to leave it.  Documents without links are no hindrance, since a last
pass deals the surplus of full shards to the others, and takes them first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewfunnel.llm.ordering import numbered
from viewfunnel.session import materialize

# How much fuller than the average a shard may get while documents move.  With
# none, neighbours whose shards are both full would stay apart; the last pass
# evens the counts out.
SLACK = 0.1


def hashed_share(*values) -> Column:
    """A number from 0 to 1 that depends on the values alone."""
    return F.pmod(F.xxhash64(*values), F.lit(1 << 30)) / float(1 << 30)


def wanted_moves(held: DataFrame, members: DataFrame, open_shards: DataFrame | None, turn: int) -> DataFrame:
    """``held`` with ``target``, the shard where most neighbours are, for the
    units that are ``better`` off there.

    Neighbours are counted per link and shard first, so a link shared by very
    many documents is no more than a row per shard to each of its units.  Of two
    neighbours that want to change places only one moves: a link's shards have
    an order of their own in each turn, and moves go upwards in it.
    """
    placed = members.join(held.select("unit", "label", "n"), "unit")
    counts = placed.groupBy("link", F.col("label").alias("target")).agg(F.sum("n").alias("near"))
    votes = placed.join(counts, "link").groupBy("unit", "target").agg(
        F.sum(F.col("near") - (F.col("target") == F.col("label")).cast("int")).alias("near")
    )
    votes = votes.join(held, "unit")
    stays = F.col("target") == F.col("label")
    if open_shards is not None:
        # One row per shard at most.
        votes = votes.join(F.broadcast(open_shards.withColumn("open", F.lit(True))), "target", "left").where(stays | F.col("open"))
    best = votes.groupBy("unit", "label", "team", "n").agg(
        F.max(F.struct("near", F.xxhash64("team", "target").alias("tie"), "target")).alias("best"), F.max(F.when(stays, F.col("near"))).alias("here")
    )
    better = F.col("best.near") > F.coalesce("here", F.lit(0))
    upwards = F.xxhash64("team", "label", F.lit(turn)) < F.xxhash64("team", "best.target", F.lit(turn))
    return best.select("unit", "label", "team", "n", better.alias("better"), F.when(better & upwards, F.col("best.target")).alias("target"))


def propagate(units: DataFrame, members: DataFrame, quota: float, rounds: int) -> DataFrame:
    """Labels for ``units`` (``unit, label, n``: ``n`` documents that move
    together, and the shard they begin in) after balanced label propagation.

    ``members`` says which links each unit has (``unit, link``).  A shard takes
    in as many documents as its ``quota`` and those that want to leave it make
    room for, chosen by the hash of their ``team``, which is their smallest link.
    Every other round only shards with places left are targets, so that what
    found no room in a full shard gathers elsewhere.  It ends when no unit would
    be better off in another shard, or after ``rounds``.
    """
    teams = members.groupBy("unit").agg(F.min("link").alias("team"))
    held = units.join(teams, "unit").select("unit", "label", "team", "n").transform(materialize)
    for turn in range(rounds):
        loads = held.groupBy("label").agg(F.sum("n").alias("load"))
        open_shards = loads.where(F.col("load") < quota).select(F.col("label").alias("target")) if turn % 2 else None
        wish = wanted_moves(held, members, open_shards, turn).transform(materialize)
        if not turn % 2 and wish.where("better").isEmpty():
            break
        # A row per shard from here on.
        going = F.col("target").isNotNull()
        stay = wish.groupBy(F.col("label").alias("target")).agg(F.sum(F.when(going, 0).otherwise(F.col("n"))).alias("stay"))
        wanted = wish.where(going).groupBy("target").agg(F.sum("n").alias("wanted")).join(stay, "target", "left")
        room = F.greatest(F.lit(quota) - F.coalesce("stay", F.lit(0)), F.lit(0.0))
        admitted = wanted.select("target", (room / F.col("wanted")).alias("admitted"))
        moves = F.coalesce(hashed_share("team", F.lit(turn)) < F.col("admitted"), F.lit(False))
        held = wish.join(F.broadcast(admitted), "target", "left").select(
            "unit", F.when(moves, F.col("target")).otherwise(F.col("label")).alias("label"), "team", "n"
        ).transform(materialize)
    return held


def dealt_evenly(rows: DataFrame, shards: int, order: list[str]) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``: those of ``label``, but for the
    surplus of labels with too many rows, which fills the others up.

    The surplus is what comes last in ``order``; it stays in order, so that
    neighbours in it mostly move together.
    """
    ranked = numbered(rows, ["label", *order])
    # One number per shard.
    held = dict(ranked.groupBy("label").count().collect())
    total = sum(held.values())
    fullest = sorted(range(shards), key=lambda shard: (-held.get(shard, 0), shard))
    due = {shard: total // shards + (place < total % shards) for place, shard in enumerate(fullest)}
    plan, first, surplus, gaps, filled = [], 0, 0, [], 0
    for shard in range(shards):
        n = held.get(shard, 0)
        plan.append((shard, first, due[shard], surplus))
        first, surplus = first + n, surplus + max(n - due[shard], 0)
        if n < due[shard]:
            gaps.append((filled, shard, n))
            filled += due[shard] - n
    plan = rows.sparkSession.createDataFrame(plan, "label int, first long, due long, surplus long")
    gaps = F.array(*[F.struct(*[F.lit(value).cast("long").alias(name) for name, value in zip(("begin", "shard", "held"), gap)]) for gap in gaps])
    place = F.col("_number") - F.col("first")
    spare = F.col("surplus") + place - F.col("due")
    stays = F.struct(F.col("label").alias("shard"), place.alias("slot"))
    if not filled:
        return ranked.join(F.broadcast(plan), "label").select(*rows.columns, stays["shard"].alias("shard"), stays["slot"].alias("slot"))
    gap = F.element_at(F.filter(gaps, lambda gap: gap["begin"] <= spare), -1)
    moves = F.struct(gap["shard"].cast("int").alias("shard"), (gap["held"] + spare - gap["begin"]).alias("slot"))
    at = F.when(place < F.col("due"), stays).otherwise(moves)
    return ranked.join(F.broadcast(plan), "label").withColumn("_at", at).select(*rows.columns, "_at.shard", "_at.slot")


def shard_documents(
    docs: DataFrame, shards: int = 40, doc_id: str = "doc_id", text: str = "text", links: DataFrame | None = None, rounds: int = 10
) -> DataFrame:
    """Every document's shard and place in it.

    ``links`` has rows ``doc_id, link``: documents with the same link value are
    neighbours, and a document may have many.  Without it, equal texts are.  A
    link with more documents than a shard holds is cut into parts that fit.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.
    ``size`` is the text's UTF-8 bytes and 16 more, ``text_crc32`` the bytes'
    CRC-32.  The law is ``rows``: shards hold equal counts, or one apart.
    ``slot`` counts from 0 without gaps.  ``grown_shard`` is NULL, as this law
    says nothing of other shard counts.  A NULL text counts as empty.  Repeated
    rows are documents of their own, and other columns are ignored.  Links that
    are NULL or name no document do nothing.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"),
        (F.length(body) + 16).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        F.substring(F.sha2(body, 256), 1, 32).alias("content"),
    )
    # Documents of one unit begin together and have the same links.
    begin = ["doc_id", "content"] if links is None else ["doc_id"]
    label = F.pmod(F.xxhash64(*begin), F.lit(shards)).cast("int")
    unit = F.concat_ws("-", "content", "label") if links is None else F.col("doc_id").cast("string")
    placed = rows.withColumn("label", label).withColumn("unit", unit).transform(materialize)
    quota = placed.count() / shards
    units = placed.groupBy("unit", "label").agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("link"))
    if links is not None:
        given = links.select(F.col("doc_id").cast("string").alias("unit"), F.col("link").cast("string").alias("link"))
        units = units.drop("link").join(given.where("link IS NOT NULL").distinct(), "unit")
    shared = units.groupBy("link").agg(F.sum("n").alias("all")).where("all > 1")
    # A part is what began in so many neighbouring shards; parts a little
    # smaller than a shard leave room for chance.
    width = F.greatest(F.floor(F.lit(shards * quota / (1 + SLACK)) / F.col("all")), F.lit(1))
    part = F.when(F.col("all") > quota, F.floor(F.col("label") / width)).otherwise(0)
    members = units.join(shared, "link").select("unit", "label", "n", F.concat_ws("-", "link", part).alias("link")).transform(materialize)
    moved = propagate(members.select("unit", "label", "n").distinct(), members.select("unit", "link"), quota * (1 + SLACK), rounds)
    found = placed.withColumnRenamed("label", "home").join(moved.select("unit", "label", "team"), "unit", "left")
    found = found.withColumn("label", F.coalesce("label", "home")).withColumn("alone", F.col("team").isNull())
    return dealt_evenly(found, shards, ["alone", "team", "content", "doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
