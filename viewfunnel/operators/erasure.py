"""Erasing people that were deleted at the source from the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewfunnel import schemas
from viewfunnel.sinks.tables import write_table

KEY = ["tenant", "id"]


def erased_participants(changes: DataFrame) -> DataFrame:
    """Participants whose last change is a delete; a later insert revives one."""
    last = changes.groupBy(*KEY).agg(F.max_by("op", F.struct("changed_at", "change_id")).alias("last"))
    return last.where("last = 'delete'").select(*KEY)


def marked(rows: DataFrame, erased: DataFrame, column: str) -> DataFrame:
    """``rows`` with ``_erased``: whether ``column`` names an erased participant.

    Rows without a participant stay out of the join, where they would all meet
    in one task.
    """
    keys = erased.select(F.col("tenant").alias("_tenant"), F.col("id").alias("_id"), F.lit(True).alias("_erased"))
    known = rows.where(F.col(column).isNotNull())
    found = known.join(keys, (F.col("tenant") == F.col("_tenant")) & (F.col(column) == F.col("_id")), "left")
    found = found.select(*rows.columns, F.coalesce("_erased", F.lit(False)).alias("_erased"))
    return found.unionByName(rows.where(F.col(column).isNull()).withColumn("_erased", F.lit(False)))


def any_value(columns: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in columns])


def erase_deleted_participants(views: DataFrame, participants: DataFrame, changes: DataFrame, folder: str) -> DataFrame:
    """Write the three tables anew under ``folder`` without the people deleted at
    the source, and account for each table.

    Erased participants lose their row, and their changes keep only what tells
    that and when they were deleted.  Their views stay as anonymous ones.
    Everything else is copied as it is, repeated rows included.  Running this on
    its own output changes nothing, and a run that stopped can be repeated.

    Returns per ``table_name`` and ``tenant`` the rows before and after, and
    ``rows_cleared``, the kept rows that lost a value.
    """
    erased = erased_participants(changes)
    tables = {
        "participant": (participants, "id", None),
        "participant_update": (changes, "id", schemas.PARTICIPANT_ATTRS),
        "campaign_view": (views, "participant_id", ["participant_id"]),
    }
    counts = []
    for name, (rows, column, cleared) in tables.items():
        found = marked(rows, erased, column)
        if cleared is None:
            clean = found.where("NOT _erased").drop("_erased")
            loses = F.lit(False)
        else:
            clean = found.select(*[F.when(~F.col("_erased"), F.col(c)).alias(c) if c in cleared else F.col(c) for c in rows.columns])
            loses = F.col("_erased") & any_value(cleared)
        written = write_table(clean, f"{folder}/{name}.parquet")
        none = F.lit(0).cast("long")
        before = found.groupBy("tenant").agg(F.count(F.lit(1)).alias("before"), none.alias("after"), F.count_if(loses).alias("cleared"))
        after = written.groupBy("tenant").agg(none.alias("before"), F.count(F.lit(1)).alias("after"), none.alias("cleared"))
        counts.append(before.union(after).withColumn("table_name", F.lit(name)))
    return reduce(DataFrame.union, counts).groupBy("table_name", "tenant").agg(
        F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"), F.sum("cleared").alias("rows_cleared")
    )
