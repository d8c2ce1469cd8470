"""The scheduled daily job: scope tenants, check them, report, publish.

One failed tenant never blocks the others: every scoped tenant's sources
are checked first, healthy tenants are reported in one Spark job, and only
their (tenant, day) partitions are replaced.  A tenant marked ``missing``
keeps its published rows untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewfunnel.operators import report
from viewfunnel.sinks.tables import replace_report_day
from viewfunnel.sources import tenants
from viewfunnel.sources.tables import read_table
from viewfunnel.session import materialize


def tenant_presence(scope: DataFrame, views: DataFrame, participants: DataFrame) -> DataFrame:
    """``tenant, status``: ``missing`` when a scoped tenant has no rows in
    either source table, else ``ok``."""
    present = (
        views.select("tenant")
        .unionByName(participants.select("tenant"))
        .transform(lambda names: tenants.scoped(names, scope))
        .distinct()
        .withColumn("present", F.lit(True))
    )
    return scope.select("tenant").distinct().join(present, "tenant", "left").select(
        "tenant", F.when(F.col("present"), F.lit("ok")).otherwise(F.lit("missing")).alias("status")
    )


def with_row_counts(status: DataFrame, rows: DataFrame) -> DataFrame:
    """``tenant, status, report_rows``; a missing tenant has none."""
    counts = rows.groupBy("tenant").agg(F.count(F.lit(1)).alias("report_rows"))
    return status.join(counts, "tenant", "left").select(
        "tenant",
        "status",
        F.when(F.col("status") == "ok", F.coalesce(F.col("report_rows"), F.lit(0))).otherwise(F.lit(0)).alias("report_rows"),
    )


def tenant_status(scope: DataFrame, views: DataFrame, participants: DataFrame, day, run_ts) -> DataFrame:
    """``tenant, status, report_rows`` for every scoped tenant."""
    status = tenant_presence(scope, views, participants)
    healthy = status.where(F.col("status") == "ok")
    rows = report.campaign_report(tenants.scoped(views, healthy), tenants.scoped(participants, healthy), day, run_ts)
    return with_row_counts(status, rows)


def refresh_day(spark, sources_root: str, table_path: str, day, run_ts, pattern: str = tenants.DEFAULT_PATTERN) -> DataFrame:
    """Refresh one day of the published report for the tenants in scope.

    Scope: the manifest in force, else the tenants matching ``pattern``.
    Healthy tenants' rows for ``day`` are replaced (an emptied day is
    cleared); missing tenants, other days and other tenants are left as
    they are.  Returns the per-tenant status.  Rerunning with the same
    inputs leaves the same table except ``created``.
    """
    views = read_table(spark, sources_root, "campaign_view")
    participants = read_table(spark, sources_root, "participant")
    scope = tenants.run_scope(read_table(spark, sources_root, "tenant_list"), views, participants).transform(materialize)
    status = tenant_presence(scope, views, participants).transform(materialize)
    healthy = status.where(F.col("status") == "ok").select("tenant").transform(materialize)
    rows = report.campaign_report(tenants.scoped(views, healthy), tenants.scoped(participants, healthy), day, run_ts)
    rows = rows.transform(materialize)
    replace_report_day(spark, rows, table_path, healthy, day)
    return with_row_counts(status, rows)
