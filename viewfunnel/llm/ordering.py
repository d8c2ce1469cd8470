"""Positions and neighbours in one order over a whole table, without a task
that sees all of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewfunnel.session import materialize


def numbered(rows: DataFrame, order: list) -> DataFrame:
    """``rows`` with ``_number``, their place from 0 in a total order.

    Rows are range-partitioned and stored sorted; a count per partition then
    says where each begins, so no task numbers them all.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = ranged.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_place")).transform(materialize)
    counts = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("n"), F.min("_place").alias("first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    # One row per partition: small by construction.
    return stored.join(F.broadcast(starts), "_part").select(*rows.columns, (F.col("start") + F.col("_place") - F.col("first")).alias("_number"))


def with_next(rows: DataFrame, key: str, columns: list[str], per_range: int = 4000, ranges: int = 2000) -> DataFrame:
    """``rows`` with ``_next``, a struct of the following row's ``columns``.

    Rows are ordered by ``key``, NULL first, then by ``columns``; the first
    row follows the last.  Keys are cut into ranges of about ``per_range``
    rows, at most ``ranges`` of them.  Each range also gets a copy of the next
    range's first rows, so one pass finds every neighbour and no task sees all
    rows.  Only the ranges' first keys come to the driver.
    """
    ordered = rows.withColumn("_key", F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)).cast("long")))
    keys = ordered.select("_key")
    wanted = min(ranges, 1 + keys.count() // per_range)
    shares = [i / wanted for i in range(1, wanted)]
    found = keys.agg(F.percentile_approx("_key", shares, 10 * wanted)).first()[0] if shares else None
    cuts = F.array(*[F.lit(cut) for cut in sorted(set(found or []))]).cast("array<long>")
    own = F.size(F.filter(cuts, lambda cut: cut <= F.col("_key")))
    starts = keys.groupBy(own.alias("range")).agg(F.min("_key").alias("first")).orderBy("range").collect()
    first = F.array(*[F.lit(row["first"]) for row in starts]).cast("array<long>")
    before = F.array(*[F.lit(starts[i - 1]["range"]) for i in range(len(starts))]).cast("array<int>")
    copied_to = F.get(before, (F.array_position(first, F.col("_key")) - 1).cast("int"))
    places = F.array(
        F.struct(own.alias("range"), F.lit(False).alias("copy")), F.struct(copied_to.alias("range"), F.lit(True).alias("copy"))
    )
    spread = ordered.withColumn("_at", F.explode(F.filter(places, lambda at: at["range"].isNotNull())))
    order = Window.partitionBy("_at.range").orderBy("_at.copy", "_key", *columns)
    following = spread.withColumn("_next", F.lead(F.struct(*columns)).over(order))
    return following.where(~F.col("_at.copy")).drop("_at", "_key")
