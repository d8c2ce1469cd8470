"""Mixing the sources of a corpus to target weights by entropy balancing.

Each source gets a target number of words.  Among all ways to take documents
0 to ``MOST`` times that meet the targets, entropy balancing picks the one
closest to taking each document once.  Its rates are ``exp(tilt * size)``, one
tilt per source, and Newton's method finds the tilts as a table: each iteration
is one grouped sum over the counts of documents by source and size.  The
rates are then rounded to whole copies whose words add up to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewfunnel.llm.ordering import numbered
from viewfunnel.llm.text import word_count
from viewfunnel.session import materialize

WEIGHTS = (5, 2, 1)

# The most copies of a document.
MOST = 3
ITERATIONS = 30


def document_sizes(docs: DataFrame, doc_id: str, source: str, text: str) -> DataFrame:
    """``docs`` with ``_source`` (never NULL), ``_size`` in words and ``_draw``, a
    hash of id and text that orders documents of one source and size."""
    name = F.col(f"`{source}`")
    return docs.withColumns(
        {
            "_source": F.when(name.isNull(), "n").otherwise(F.concat(F.lit("="), name)),
            "_size": word_count(F.col(f"`{text}`")),
            "_draw": F.xxhash64(F.col(f"`{doc_id}`"), F.col(f"`{text}`")),
        }
    )


def target_words(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """``sources`` (``_source, source_size``, one row each) with ``target``.

    Sources in code-point order, NULL last, take the weights in turn and share
    all words by them.  A target stops at ``most`` times its source, and the
    excess goes to the others by weight until none is above.  That share per
    weight is the largest of those found by stopping the first 0, 1, 2 ...
    sources in the order in which they reach their limit.
    """
    turn = (F.row_number().over(Window.orderBy("_source")) - 1) % len(weights) + 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
    limit = F.col("source_size") * most
    earlier = Window.orderBy(limit / F.col("weight"), "_source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    )
    shared = weighed.withColumn("_share", share).withColumn("_share", F.max("_share").over(everything))
    return shared.select("_source", "source_size", F.least(limit.cast("double"), F.col("weight") * F.col("_share")).alias("target"))


def exact_sum(value: Column) -> Column:
    """A sum that comes out the same in whatever order rows arrive."""
    return F.sum(value.cast("decimal(30,6)")).cast("double")


def solve_tilts(cells: DataFrame, targets: DataFrame, most: int = MOST) -> DataFrame:
    """``targets`` with ``tilt`` and ``scale``: a document of ``size`` words is
    taken at the rate ``exp(tilt * size / scale)``, ``most`` at the most.

    ``cells`` counts documents: ``_source, _size, n``.  Newton's steps work on
    the logarithm of the words taken, which is nearly straight where one rate
    dominates, and a step that leaves the interval known to hold the solution
    halves it instead.
    """
    documents = cells.groupBy("_source").agg(F.sum("n").alias("documents"))
    state = targets.join(documents, "_source").select(
        *targets.columns,
        (F.col("source_size") / F.col("documents")).alias("scale"),
        F.lit(0.0).alias("tilt"),
        F.lit(-1e6).alias("low"),
        F.lit(1e6).alias("high"),
        (F.col("target") >= most * F.col("source_size")).alias("solved"),
    )
    state = state.withColumn("tilt", F.when(F.col("solved"), 1e6).otherwise(F.col("tilt"))).transform(materialize)
    x = F.col("_size") / F.col("scale")
    rate = F.exp(F.least(F.col("tilt") * x, F.lit(2.0)))
    words = F.col("n") * F.col("_size")
    for _ in range(ITERATIONS):
        if state.where("NOT solved").isEmpty():
            break
        sums = (
            cells.join(state.where("NOT solved"), "_source")
            .groupBy("_source")
            .agg(exact_sum(words * F.least(rate, F.lit(float(most)))).alias("taken"), exact_sum(F.when(rate < most, words * rate * x)).alias("slope"))
        )
        over = F.col("taken") > F.col("target")
        low = F.when(over, F.col("low")).otherwise(F.col("tilt"))
        high = F.when(over, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - F.try_divide(F.log(F.col("taken") / F.col("target")) * F.col("taken"), F.col("slope"))
        inside = (step > F.col("_low")) & (step < F.col("_high"))
        near = F.abs(F.col("taken") - F.col("target")) <= F.greatest(F.lit(0.5), F.col("target") * 1e-6)
        moved = state.join(sums, "_source", "left").withColumns({"_low": low, "_high": high, "_near": near})
        tilt = F.when(inside, step).otherwise((F.col("_low") + F.col("_high")) / 2)
        state = moved.select(
            *targets.columns,
            "scale",
            F.when(F.col("solved") | F.col("_near"), F.col("tilt")).otherwise(tilt).alias("tilt"),
            F.when(F.col("solved"), F.col("low")).otherwise(F.col("_low")).alias("low"),
            F.when(F.col("solved"), F.col("high")).otherwise(F.col("_high")).alias("high"),
            (F.col("solved") | F.coalesce("_near", F.lit(True))).alias("solved"),
        ).transform(materialize)
    return state.select(*targets.columns, "scale", "tilt")


def filled_up(cells: DataFrame, more: Column, order: list[Column]) -> DataFrame:
    """``cells`` with ``more`` copies for each in ``order``, as long as their words
    fit into the source's ``missing`` ones."""
    source = Window.partitionBy("_source")
    fits = (more > 0) & (F.col("_size") > 0) & (F.col("_size") <= F.col("missing"))
    summed = cells.withColumn("_more", F.when(fits, more).otherwise(F.lit(0))).withColumn(
        "_sum", F.sum(F.col("_more") * F.col("_size")).over(source.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    )
    added = F.when(F.col("_sum") <= F.col("missing"), F.col("_more")).otherwise(F.lit(0))
    left = F.col("missing") - F.sum(added * F.col("_size")).over(source)
    return summed.withColumns({"copies": F.col("copies") + added, "missing": left}).select(*cells.columns)


def whole_copies(cells: DataFrame, tilts: DataFrame, most: int = MOST) -> DataFrame:
    """``_source, _size, n, copies``: how often each cell's documents are taken
    in all.

    Each cell's expected copies are rounded down.  The words still missing go to
    the cells with the largest remainders first.  Where a few very long
    documents make up a source, that leaves a gap, and others are taken more
    often; the last words come from one cell of each order of magnitude, largest
    first.  All steps see one row per distinct document size of a source, so
    their work is bounded by its longest document, not by its documents.
    """
    rate = F.when(F.col("target") >= most * F.col("source_size"), F.lit(float(most))).otherwise(
        F.least(F.exp(F.least(F.col("tilt") * F.col("_size") / F.col("scale"), F.lit(2.0))), F.lit(float(most)))
    )
    # Rounding hides the last digits, in which two runs could differ.
    floored = cells.join(tilts, "_source").withColumn("_expected", F.round(F.col("n") * rate, 6))
    floored = floored.withColumn("copies", F.floor("_expected").cast("long")).withColumn("_rest", F.col("_expected") - F.col("copies"))
    taken = F.sum(F.col("copies") * F.col("_size")).over(Window.partitionBy("_source"))
    floored = floored.select("_source", "_size", "n", "copies", "_rest", (F.floor("target") - taken).cast("long").alias("missing"))
    spare = most * F.col("n") - F.col("copies")
    one_more = filled_up(floored, F.least(spare, F.lit(1)), [F.desc("_rest"), F.col("_size")])
    grown = filled_up(one_more, spare, [F.xxhash64("_size"), F.col("_size")]).transform(materialize)
    one_each = (
        grown.where((spare > 0) & (F.col("_size") > 0) & (F.col("_size") <= F.col("missing")))
        .groupBy("_source", "missing", F.length(F.bin("_size")).alias("digits"))
        .agg(F.max_by(F.struct("_size", spare.alias("spare")), F.struct(spare * F.col("_size"), "_size")).alias("cell"))
        .groupBy("_source", "missing")
        .agg(F.sort_array(F.collect_list("cell"), asc=False).alias("cells"))
    )

    def take(state: Column, cell: Column) -> Column:
        more = F.least(F.floor(state["left"] / cell["_size"]), cell["spare"])
        taken = F.array_append(state["taken"], F.struct(cell["_size"].alias("_size"), more.alias("more")))
        return F.struct((state["left"] - more * cell["_size"]).alias("left"), taken.alias("taken"))

    start = F.struct(F.col("missing").alias("left"), F.array().cast("array<struct<_size:bigint,more:bigint>>").alias("taken"))
    more = one_each.select("_source", F.explode(F.aggregate("cells", start, take)["taken"]).alias("t")).select("_source", "t._size", "t.more")
    return grown.join(more, ["_source", "_size"], "left").select(
        "_source", "_size", "n", (F.col("copies") + F.coalesce("more", F.lit(0))).alias("copies")
    )


def plan_mix(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """How often to take each kind of document of ``document_sizes``:
    ``_source, _size, source_size, target, base, last_draw``.

    A document is taken ``base`` times, and once more when its ``_draw`` is at
    most ``last_draw``.
    """
    cells = sized.groupBy("_source", "_size").agg(F.count(F.lit(1)).alias("n")).transform(materialize)
    sizes = cells.groupBy("_source").agg(F.sum(F.col("n") * F.col("_size")).alias("source_size"))
    targets = target_words(sizes, weights, most).transform(materialize)
    copies = whole_copies(cells, solve_tilts(cells, targets, most), most)
    split = copies.select("_source", "_size", F.floor(F.col("copies") / F.col("n")).alias("base"), (F.col("copies") % F.col("n")).alias("extra"))
    split = split.transform(materialize)
    # The draw of the last document to be taken once more, by its place among
    # those of its source and size.
    ranked = numbered(sized.join(split.where("extra > 0"), ["_source", "_size"]).select("_source", "_size", "_draw", "extra"), ["_source", "_size", "_draw"])
    first = ranked.groupBy("_source", "_size").agg(F.min("_number").alias("first"))
    last = ranked.join(first, ["_source", "_size"]).where("_number = first + extra - 1").select("_source", "_size", F.col("_draw").alias("last_draw"))
    return split.join(last, ["_source", "_size"], "left").join(targets, "_source").drop("extra").transform(materialize)


def copies_taken() -> Column:
    return (F.col("base") + F.coalesce(F.col("_draw") <= F.col("last_draw"), F.lit(False)).cast("long")).cast("int")


def mixed_words(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """What the mix takes of every document: ``doc_id, source, size,
    source_size, target, copies, taken``, the last in words.

    A NULL text has no words and NULL sources are one source.  Rows equal in id
    and text are taken alike.  Other columns are ignored.
    """
    columns = ["_source", "_size", "_draw", F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{source}`").alias("source")]
    sized = document_sizes(docs, doc_id, source, text).select(*columns).transform(materialize)
    return sized.join(plan_mix(sized), ["_source", "_size"]).select(
        "doc_id",
        "source",
        F.col("_size").alias("size"),
        "source_size",
        "target",
        copies_taken().alias("copies"),
        (F.col("_size") * copies_taken()).alias("taken"),
    )


def mix(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """``docs`` mixed to the target weights: a row for each copy taken.

    Rows keep all their columns, whatever their names; a document taken 0 times
    goes.
    """
    # Inside a struct the documents' columns can't clash with those of the plan.
    own = [F.col(f"`{c}`") for c in docs.columns]
    named = {"_id": doc_id, "_name": source, "_body": text}
    held = docs.select(F.struct(*own).alias("_document"), *[F.col(f"`{c}`").alias(name) for name, c in named.items()])
    sized = document_sizes(held, "_id", "_name", "_body").drop(*named)
    plan = plan_mix(sized.select("_source", "_size", "_draw").transform(materialize))
    counted = sized.join(plan, ["_source", "_size"]).withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies_taken())))
    return counted.select("_document.*")
