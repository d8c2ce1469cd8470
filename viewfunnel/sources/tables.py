"""Declared-schema readers and the de-duplication every job relies on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from viewfunnel import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet exports."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return spark.read.schema(schemas.SCHEMAS[name]).parquet(table_path(root, name))


def distinct_views(views: DataFrame) -> DataFrame:
    """One row per ``view_id``.

    A repeated delivery repeats the whole row, so removing identical rows
    is removing repeats.  ``distinct`` is a hash aggregate on the row (a
    ``dropDuplicates`` with text columns would sort instead), and its
    map-side partial aggregation collapses a view delivered very many
    times before the shuffle.
    """
    return views.distinct()


def distinct_participants(participants: DataFrame) -> DataFrame:
    """One row per ``(tenant, id)``; repeated export rows are identical."""
    return participants.distinct()


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id``; a repeated delivery repeats the whole row."""
    return changes.distinct()
