"""Campaign totals and the link rows shown beside them.

Totals are sums over a campaign-day's link groups taken on the raw link,
link-less groups included, so a person on two links counts twice (a
``rollup`` would recount them and give different numbers).  Two rules are
special: money skips every group whose link is NULL or contains ``TOTAL``
(case-sensitive, so ``SUBTOTAL`` too) while their payers stay in the
divisor of the average payment; and the total engagement time is the sum
of the groups' mean times, truncated to seconds and wrapped at 24 hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewfunnel.functions.formatting import MAX_TIME_SECONDS

CAMPAIGN_DAY = ["tenant", "report_day", "campaign_id"]

SUMMED = [
    "views",
    "leads",
    "paid_leads",
    "unique_leads",
    "recuring_leads",
    "sms_parts",
    "giftcards_sent",
    "abandoned_transactions",
    "games_finished",
]

REPORT_METRICS = [
    "views",
    "leads",
    "paid_leads",
    "unique_leads",
    "recuring_leads",
    "sms_parts",
    "giftcards_sent",
    "money_received",
    "abandoned_transactions",
    "games_finished",
]


def _has_link():
    return F.col("link").isNotNull() & (F.col("link") != "")


def campaign_link_summary(merged: DataFrame) -> DataFrame:
    """Per campaign-day: distinct non-empty links and the earliest date."""
    return (
        merged.where(F.col("campaign_id").isNotNull())
        .groupBy(*CAMPAIGN_DAY)
        .agg(F.count_if(_has_link()).alias("n_links"), F.min("date").alias("date"))
    )


def campaign_totals(merged: DataFrame) -> DataFrame:
    """One total per campaign-day (campaign 0 included, NULL never)."""
    money_counted = F.col("link").isNotNull() & ~F.col("link").contains("TOTAL")
    # least() skips NULLs, so groups without engagement stay NULL explicitly.
    capped = F.when(
        F.col("engagement_seconds").isNotNull(),
        F.least(F.col("engagement_seconds"), F.lit(MAX_TIME_SECONDS).cast("decimal(18,4)")),
    )
    total_seconds = F.floor(F.sum(capped)).cast("long")
    return (
        merged.where(F.col("campaign_id").isNotNull())
        .groupBy(*CAMPAIGN_DAY)
        .agg(
            F.min("date").alias("date"),
            F.count_if(_has_link()).alias("n_links"),
            *[F.sum(c).alias(c) for c in SUMMED],
            F.coalesce(F.sum(F.when(money_counted, F.col("money_received"))), F.lit(0))
            .cast("decimal(22,2)")
            .alias("money_received"),
            F.pmod(total_seconds, F.lit(86400)).alias("engagement_total_seconds"),
        )
        .select(
            *CAMPAIGN_DAY,
            "date",
            "n_links",
            *[c for c in SUMMED if c not in ("abandoned_transactions", "games_finished")],
            "money_received",
            "abandoned_transactions",
            "games_finished",
            "engagement_total_seconds",
        )
    )


def total_label(n_links):
    return F.format_string("TOTAL (%d links)", n_links)


def link_labels(merged: DataFrame) -> DataFrame:
    """Each group's merge key and its campaign's total label.

    NULL and empty links share the key ``TOTAL`` with a link literally
    named so.  The summary is one row per campaign-day, joined back on
    that key; a hot campaign's many groups are split by skew handling.
    """
    summary = campaign_link_summary(merged).select(*CAMPAIGN_DAY, "n_links")
    groups = merged.where(F.col("campaign_id").isNotNull()).select(*CAMPAIGN_DAY, "link")
    return groups.join(summary, CAMPAIGN_DAY, "inner").select(
        *CAMPAIGN_DAY,
        "link",
        F.coalesce(F.nullif(F.col("link"), F.lit("")), F.lit("TOTAL")).alias("link_key"),
        total_label(F.col("n_links")).alias("total_label"),
    )


def valid_link_rows(merged: DataFrame) -> DataFrame:
    """Groups that may appear as link rows of the report.

    Campaign 0 and NULL campaigns, and NULL, ``''`` and ``TOTAL`` links,
    have no row of their own; they still count in the totals.
    """
    return merged.where(
        F.col("campaign_id").isNotNull()
        & (F.col("campaign_id") != 0)
        & F.col("link").isNotNull()
        & ~F.col("link").isin("", "TOTAL")
    )


def links_with_totals(merged: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Link rows and campaign total rows together, numbers unformatted.

    ``engagement_seconds`` is set on link rows and
    ``engagement_total_seconds`` on total rows.
    """
    if totals is None:
        totals = campaign_totals(merged)
    links = valid_link_rows(merged).select(
        *CAMPAIGN_DAY,
        "link",
        F.lit(False).alias("is_total"),
        "date",
        *REPORT_METRICS,
        "engagement_seconds",
        F.lit(None).cast("long").alias("engagement_total_seconds"),
    )
    total_rows = totals.select(
        *CAMPAIGN_DAY,
        total_label(F.col("n_links")).alias("link"),
        F.lit(True).alias("is_total"),
        "date",
        *REPORT_METRICS,
        F.lit(None).cast("decimal(18,4)").alias("engagement_seconds"),
        "engagement_total_seconds",
    )
    return links.unionByName(total_rows)
