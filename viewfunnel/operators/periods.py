"""Campaigns over periods of days: exact counts of people, and unusual days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewfunnel.operators.metrics import joined_groups

CAMPAIGN = ["tenant", "campaign_id"]
PERIODS = (1, 7, 28)
MEASURES = ("leads", "paid_leads", "unique_leads")


def daily_people(views: DataFrame, participants: DataFrame) -> DataFrame:
    """Who saw a campaign on a day: one row per campaign, day and participant.

    A day with only anonymous views has one row without a participant.  Counts
    over any period follow from this table without the views.
    """
    groups = joined_groups(views.where(F.col("campaign_id").isNotNull()), participants, ["is_lead", "is_paid"], ["telephone"])
    return groups.select(*CAMPAIGN, "report_day", F.col("p_id").alias("participant_id"), "is_lead", "is_paid", "telephone").distinct()


def period_unique_leads(people: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Different leads, payers and payers' phone numbers of each campaign over the
    ``days`` up to each day with a view.

    ``people`` comes from ``daily_people``.  A person seen on a day counts in the
    periods that end on it or up to ``days`` later, but no longer than until they
    are seen again.  So each sighting adds one on its day and takes one off
    later, and a running sum over days gives exact counts: nobody is counted
    twice, and no row is repeated for every day of a period.
    """
    number = F.col("participant_id").cast("string")
    values = {"leads": F.when(F.col("is_lead"), number), "paid_leads": F.when(F.col("is_paid"), number), "unique_leads": F.when(F.col("is_paid"), F.col("telephone"))}
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), value.alias("who")) for name, value in values.items()])).alias("seen")
    seen = people.select(*CAMPAIGN, "report_day", each).select(*CAMPAIGN, "report_day", "seen.*").where("who IS NOT NULL").distinct()
    again = F.lead("report_day").over(Window.partitionBy(*CAMPAIGN, "measure", "who").orderBy("report_day"))
    lasting = seen.withColumn("again", again).withColumn("days", F.explode(F.array(*map(F.lit, periods))))
    until = F.least(F.expr("date_add(report_day, days)"), F.col("again"))
    change = F.explode(F.array(F.struct(F.col("report_day").alias("day"), F.lit(1).alias("by")), F.struct(until.alias("day"), F.lit(-1).alias("by"))))
    changes = lasting.select(*CAMPAIGN, "days", "measure", change.alias("change"))
    sums = [F.sum(F.when(F.col("measure") == m, F.col("change.by")).otherwise(0)).alias(m) for m in MEASURES]
    moved = changes.groupBy(*CAMPAIGN, "days", F.col("change.day").alias("report_day")).agg(*sums, F.lit(False).alias("shown"))
    viewed = people.select(*CAMPAIGN, F.explode(F.array(*map(F.lit, periods))).alias("days"), "report_day").distinct()
    viewed = viewed.select("*", *[F.lit(0).cast("long").alias(m) for m in MEASURES], F.lit(True).alias("shown"))
    daily = moved.unionByName(viewed).groupBy(*CAMPAIGN, "days", "report_day").agg(*[F.sum(m).alias(m) for m in MEASURES], F.bool_or("shown").alias("shown"))
    # One row per campaign, length and day.
    so_far = Window.partitionBy(*CAMPAIGN, "days").orderBy("report_day")
    counted = daily.select(*CAMPAIGN, "report_day", "days", *[F.sum(m).over(so_far).alias(m) for m in MEASURES], "shown")
    return counted.where("shown").drop("shown")


def campaign_odd_days(totals: DataFrame, times: int = 5) -> DataFrame:
    """Days on which a campaign's views, leads or payers were unusual.

    ``totals`` are campaign totals.  From a campaign's first day on, every day on
    which its tenant has any total counts, with zeros where the campaign has
    none.  A value is ``expected`` to be the median of its weekday; the
    ``spread`` is the median distance from that over all days, at least 1.  Days
    more than ``times`` the spread away are returned.  Medians, unlike means,
    are not moved by the odd days themselves.
    """
    measures = ["views", "leads", "paid_leads"]
    days = totals.select("tenant", "report_day").distinct()
    begun = totals.groupBy(*CAMPAIGN).agg(F.min("report_day").alias("first"))
    judged = begun.join(days, "tenant").where("report_day >= first").drop("first")
    known = totals.select(*CAMPAIGN, "report_day", *measures)
    filled = judged.join(known, [*CAMPAIGN, "report_day"], "left").na.fill(0, measures)
    long = filled.unpivot([*CAMPAIGN, "report_day"], measures, "measure", "value")
    weekday = Window.partitionBy(*CAMPAIGN, "measure", F.weekday("report_day"))
    away = F.abs(F.col("value") - F.col("expected"))
    expected = long.withColumn("expected", F.median("value").over(weekday)).withColumn("away", away)
    spread = F.greatest(F.median("away").over(Window.partitionBy(*CAMPAIGN, "measure")), F.lit(1.0))
    return expected.withColumn("spread", spread).where(F.col("away") > times * F.col("spread")).drop("away")
