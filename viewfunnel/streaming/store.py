"""Stored tables the streams append to and rewrite."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewfunnel import schemas
from viewfunnel.operators import windows
from viewfunnel.sinks.versions import clustered

VIEW_COLUMNS = [f.name for f in schemas.VIEW]


def read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at ``path``, or None when nothing was written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException:
        return None


STORED_VIEW = T.StructType([*schemas.VIEW.fields, T.StructField("ingest_day", T.DateType())])


def append_new_views(batch: DataFrame, store_path: str) -> None:
    """Append the views of a batch that the store does not hold yet.

    The store is partitioned by the view's own day (``ingest_day``; NULL
    for views without a time).  Repeats are identical rows, so a repeat of
    a stored view has the same day: only the batch's days are read for the
    anti-join, however large the store grows.
    """
    fresh = batch.select(*VIEW_COLUMNS).distinct().withColumn("ingest_day", F.to_date("created"))
    stored = read_or_none(batch.sparkSession, store_path, STORED_VIEW)
    if stored is not None:
        days = [r.day for r in batch.select(F.to_date("created").alias("day")).distinct().collect()]
        known_days = [d for d in days if d is not None]
        in_days = F.col("ingest_day").isin(known_days) if known_days else F.lit(False)
        if None in days:
            in_days = in_days | F.col("ingest_day").isNull()
        fresh = fresh.join(stored.where(in_days).select("view_id"), "view_id", "left_anti")
    clustered(fresh, ["ingest_day"]).write.mode("append").partitionBy("ingest_day").parquet(store_path)


def stored_views(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema(STORED_VIEW).parquet(store_path)


def touched_pairs(views: DataFrame) -> DataFrame:
    """Distinct ``(tenant, report_day)`` of views that belong to a day."""
    return windows.with_report_day(views).select("tenant", "report_day").distinct()


def views_of_pairs(spark: SparkSession, store_path: str, pairs: DataFrame) -> DataFrame:
    """Stored views of the given tenant days, with ``report_day`` set.

    The pairs' days prune the store's day partitions before the semi-join.
    """
    days = [r.report_day for r in pairs.select("report_day").distinct().collect()]
    v = stored_views(spark, store_path).where(F.col("ingest_day").isin(days) if days else F.lit(False))
    return windows.with_report_day(v.drop("ingest_day")).join(pairs, ["tenant", "report_day"], "left_semi")
