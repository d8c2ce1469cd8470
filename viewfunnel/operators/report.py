"""The dashboard report: formatted link and total rows per campaign-day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewfunnel.functions import formatting as fmt
from viewfunnel.functions.folding import fold_link
from viewfunnel.operators import metrics, totals, windows
from viewfunnel.session import materialize


def format_report(rows: DataFrame, run_ts) -> DataFrame:
    """Turn ``links_with_totals`` rows into the published 19 columns.

    ``created`` is the injected run time, equal on every row, so a rerun
    differs only there.  ``games_finished`` is a plain integer text.
    """
    engagement = F.when(F.col("is_total"), fmt.total_engagement_text(F.col("engagement_total_seconds"))).otherwise(
        fmt.engagement_text(F.col("engagement_seconds"))
    )
    return rows.select(
        "date",
        "campaign_id",
        "link",
        "views",
        "leads",
        "paid_leads",
        "unique_leads",
        "recuring_leads",
        F.col("sms_parts").cast("double").alias("sms_parts"),
        fmt.percent_text(F.col("leads"), F.col("views"), "0%").alias("conversion_rate"),
        "giftcards_sent",
        fmt.money_text(F.col("money_received")).alias("money_received"),
        fmt.average_payment_text(F.col("money_received"), F.col("paid_leads")).alias("avarage_payment"),
        engagement.alias("engagement_time"),
        fmt.percent_text(F.col("abandoned_transactions"), F.col("views"), "0.00%").alias("answers_percentage"),
        F.col("games_finished").cast("string").alias("games_finished"),
        windows.ntz(run_ts).alias("created"),
        "tenant",
        "report_day",
    )


def report_from_windowed(views: DataFrame, participants: DataFrame, run_ts) -> DataFrame:
    """Report over views that a window already assigned to report days."""
    merged = materialize(metrics.merge_link_metrics(views, participants))
    return format_report(totals.links_with_totals(merged), run_ts)


def campaign_report(views: DataFrame, participants: DataFrame, day, run_ts) -> DataFrame:
    """One day's report for every tenant present in ``views``."""
    return report_from_windowed(windows.day_window(views, day), participants, run_ts)


def backfill_report(views: DataFrame, participants: DataFrame, run_ts) -> DataFrame:
    """The report for every day that has views, each day on its own."""
    return report_from_windowed(windows.with_report_day(views), participants, run_ts)


def trailing_day_report(views: DataFrame, participants: DataFrame, as_of, run_ts) -> DataFrame:
    """The report over the 24 hours before ``as_of``, as one report day."""
    return report_from_windowed(windows.trailing_window(views, as_of), participants, run_ts)


def folded_participants(participants: DataFrame) -> DataFrame:
    """Participants whose phone numbers and states are spelt in one way.

    States the report tests for become upper case, others their folded form,
    which equals none of those.
    """

    def state(name: str) -> Column:
        folded = fold_link(F.col(name))
        return F.when(folded.isin("paid", "error", "declined", "active"), F.upper(folded)).otherwise(folded)

    return participants.withColumns({"telephone": fold_link(F.col("telephone")), "status": state("status"), "custom_text4": state("custom_text4")})


def campaign_report_folded(views: DataFrame, participants: DataFrame, day, run_ts) -> DataFrame:
    """One day's report with links, states and phone numbers compared ignoring
    case and accents, as many source databases do.

    Links that fold alike are one group, shown by its least spelling; the rules
    for ``TOTAL`` and empty links apply to that spelling.
    """
    windowed = windows.day_window(views, day)
    group = ["tenant", "campaign_id", "folded"]
    spellings = windowed.where(F.col("campaign_id").isNotNull()).select("tenant", "campaign_id", "view_r").distinct()
    shown = spellings.withColumn("folded", fold_link(F.col("view_r"))).groupBy(*group).agg(F.min("view_r").alias("link"))
    alike = windowed.withColumn("view_r", fold_link(F.col("view_r")))
    merged = metrics.merge_link_metrics(alike, folded_participants(participants)).withColumnRenamed("link", "folded")
    named = merged.join(shown, group, "left").drop("folded").transform(materialize)
    return format_report(totals.links_with_totals(named), run_ts)


ORDER = ["tenant", "report_day", "campaign_id", "is_total", "link"]


def report_order(rows: DataFrame) -> DataFrame:
    """Number report rows 1, 2, ... in report order, without gaps.

    ``rows`` are ``links_with_totals`` rows (they carry ``is_total``).
    Order: tenant, day and campaign ascending; within a campaign-day its
    links in binary order, then the total.  The sorted rows are
    checkpointed once, so the per-partition row counts and the numbering
    read the same partitions; only those counts, one row per partition,
    are broadcast to turn partition offsets into positions.
    """
    ordered = (
        rows.select("tenant", "report_day", "campaign_id", "link", "is_total")
        .orderBy(*ORDER)
        .withColumn("part", F.spark_partition_id())
        .withColumn("row_id", F.monotonically_increasing_id())
        .transform(materialize)
    )
    counts = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.min("row_id").alias("base"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", "base", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    numbered = ordered.join(F.broadcast(offsets), "part")
    return numbered.select(
        "tenant",
        "report_day",
        "campaign_id",
        "link",
        (F.col("offset") + F.col("row_id") - F.col("base") + 1).alias("position"),
    )
