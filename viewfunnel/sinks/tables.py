"""The published report: day replacement, whole rewrites, read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewfunnel import schemas
from viewfunnel.operators.keys import keep_keys
from viewfunnel.operators.published import report_dedup_latest
from viewfunnel.operators.windows import day_literal
from viewfunnel.sinks.versions import clustered, publish, read_published

PARTITIONS = ["report_day", "tenant"]


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The published report with its declared schema."""
    return read_published(spark, path, schemas.REPORT, PARTITIONS)


def write_report_table(report: DataFrame, path: str) -> None:
    """Publish a complete report in the place of whatever the table held."""
    publish(report.select(*schemas.REPORT_COLUMNS), path, PARTITIONS)


def replace_report_day(spark: SparkSession, new_rows: DataFrame, path: str, scope: DataFrame, day) -> None:
    """Replace the rows of ``day`` for every tenant of ``scope``, all at once.

    A scoped tenant without new rows ends with none for the day; other days
    and tenants are never touched.  Writing the same rows twice equals writing
    once.
    """
    rows = keep_keys(new_rows.where(F.col("report_day") == day_literal(day)), scope, "tenant")
    replaced = scope.select("tenant").distinct().withColumn("report_day", day_literal(day))
    publish(rows.select(*schemas.REPORT_COLUMNS), path, PARTITIONS, replaced)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table and return it read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = clustered(df, partition_by).write.mode("overwrite").partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


def rewrite_deduplicated(spark: SparkSession, path: str) -> None:
    """Publish the table anew with one row per key (latest wins).

    Readers see the old rows until the clean ones are complete.  Running it
    again changes nothing.
    """
    write_report_table(report_dedup_latest(read_report(spark, path)), path)
