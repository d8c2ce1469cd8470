"""Per-link metrics: one definition each, used alone or fused.

A link group is ``(tenant, report_day, campaign_id, link)`` where ``link``
is the raw ``view_r``: values compare exactly, and NULL and ``''`` are
separate groups.  Each metric is a participant flag that qualifies a view
and an aggregate over the qualifying views.

Plan shape, chosen to shuffle little:

1. views are shuffled once, by ``(tenant, participant_id)``; removing repeats,
   counting views per ``(group, participant_id)`` and joining the participants
   all happen within those partitions;
2. anonymous views carry a salt made of their group and a range of view ids,
   so they spread over all partitions, a hot campaign's too;
3. the metrics aggregate per group, with counted phone numbers first grouped
   per ``(group, telephone)`` so that two distinct counts need no ``Expand``.

Money, SMS parts, gift cards, abandonments, games and engagement time count
once per **view**: a payer of 100 who views twice adds 200.  People counts
(``leads``, ``paid_leads``) and phone counts are distinct within a group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewfunnel.functions.formatting import rounded_ratio
from viewfunnel.functions.segments import FLAG_INPUTS, FLAG_NAMES, segment_flags, sms_units

GROUP = ["tenant", "report_day", "campaign_id", "link"]


@dataclass(frozen=True)
class LinkMetric:
    """A metric: output column, qualifying flag and how it aggregates.

    ``kind`` is ``people`` (distinct participant ids), ``phones`` (distinct
    telephone strings), ``views`` (qualifying views), ``sum`` (a per-view
    value summed over qualifying views) or ``mean`` (view-weighted mean).
    """

    name: str
    flag: str
    kind: str
    value: str | None = None
    sql_type: str = "bigint"


METRICS = [
    LinkMetric("leads", "is_lead", "people"),
    LinkMetric("paid_leads", "is_paid", "people"),
    LinkMetric("unique_leads", "is_paid_phone", "phones"),
    LinkMetric("recuring_leads", "is_recurring", "phones"),
    LinkMetric("sms_parts", "has_sms", "sum", "sms_units", "double"),
    LinkMetric("giftcards_sent", "has_coupon", "views"),
    LinkMetric("money_received", "has_payment", "sum", "amount", "decimal(22,2)"),
    LinkMetric("engagement_seconds", "has_time", "mean", "time_spent", "decimal(18,4)"),
    LinkMetric("abandoned_transactions", "is_abandoned", "views"),
    LinkMetric("games_finished", "has_score", "views"),
]

METRIC_BY_NAME = {m.name: m for m in METRICS}


# Per-participant values the metrics aggregate, and the columns they read.
VALUE_INPUTS = {
    "telephone": ["telephone"],
    "amount": ["amount"],
    "time_spent": ["time_spent"],
    "sms_units": ["report_download_email", "sms_parts"],
}
VALUE_NAMES = list(VALUE_INPUTS)


def null_safe_salt(key: str, spread_over: list):
    """A join-key salt: 0 for rows with ``key``, a hash of ``spread_over``
    otherwise.  A NULL key never matches, but without a salt all such rows
    would hash into one shuffle partition."""
    return F.when(F.col(key).isNull(), F.xxhash64(*spread_over)).otherwise(F.lit(0).cast("long"))


def by_participant(rows: DataFrame, key: str, spread_over: list) -> DataFrame:
    """``rows`` with a ``_salt``, shuffled by tenant, participant and salt into
    the session's number of partitions.

    What groups or joins by these needs no further shuffle.  The number is
    given, so small partitions are not merged: several hash tables of the same
    rows are in memory at once in such a task.
    """
    salted = rows.withColumn("_salt", F.pmod(null_safe_salt(key, spread_over), F.lit(4096)).cast("int"))
    return salted.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "tenant", key, "_salt")


def participant_facts(participants: DataFrame, flags=FLAG_NAMES, values=VALUE_NAMES) -> DataFrame:
    """Distinct participants reduced to what the metrics read.

    Only the columns behind the requested ``flags`` and ``values`` are
    read, so a metric that needs one flag scans and shuffles a few
    columns.  Repeated export rows are identical, so removing repeats
    after the projection is exact.  Flags and the SMS count are computed
    once per participant, before the join.
    """
    inputs = {c for f in flags for c in FLAG_INPUTS[f]} | {c for v in values for c in VALUE_INPUTS[v]}
    columns = ["tenant", "id", "created", *sorted(inputs)]
    p = by_participant(participants.select(*columns), "id", ["id"]).distinct()
    every = segment_flags()
    derived = {"sms_units": sms_units()}
    return p.select(
        F.col("tenant").alias("p_tenant"),
        F.col("id").alias("p_id"),
        F.col("_salt").alias("p_salt"),
        F.col("created").alias("p_created"),
        *[derived.get(v, F.col(v)).alias(v) for v in values],
        *[every[f].alias(f) for f in flags],
    )


# Of a group's anonymous views, those with ids within such a range stay together.
ID_RANGE = 1_000_000


def view_groups(views: DataFrame) -> DataFrame:
    """Distinct views counted per link group and participant.

    Expects ``report_day`` to be set by a window.  ``n`` is the number of
    views and ``first_view`` the earliest view time of the pair.  A group with
    very many anonymous views has several rows for them.  Repeats are removed
    by everything but the time, which is then only shuffled for callers that
    read ``first_view``.
    """
    v = views.withColumnRenamed("view_r", "link")
    dealt = by_participant(v, "participant_id", [*GROUP, F.floor(F.col("view_id") / ID_RANGE)])
    pair = [*GROUP, "participant_id", "_salt"]
    distinct = dealt.groupBy("view_id", *pair).agg(F.min("created").alias("created"))
    return distinct.groupBy(*pair).agg(F.count(F.lit(1)).alias("n"), F.min("created").alias("first_view"))


def joined_groups(views: DataFrame, participants: DataFrame, flags=FLAG_NAMES, values=VALUE_NAMES) -> DataFrame:
    """View groups with their participant's facts; flags false when none.

    The rows of ``view_groups``.  The view table is scanned and shuffled once.
    """
    g = view_groups(views)
    p = participant_facts(participants, flags, values)
    joined = g.join(
        p,
        (F.col("tenant") == F.col("p_tenant"))
        & (F.col("participant_id") == F.col("p_id"))
        & (F.col("_salt") == F.col("p_salt")),
        "left",
    )
    return joined.select(
        *GROUP,
        "participant_id",
        "p_id",
        "n",
        "first_view",
        "p_created",
        *values,
        *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in flags],
    )


def _per_view_value(metric: LinkMetric) -> Column:
    """A qualifying row's contribution, weighted by its number of views."""
    n = F.col("n")
    if metric.kind == "views":
        return n
    if metric.name == "money_received":
        return F.col("amount").cast("decimal(22,2)") * n.cast("decimal(20,0)")
    if metric.kind == "mean":
        return F.col(metric.value).cast("long") * n
    return F.col(metric.value) * n


def link_metric(views: DataFrame, participants: DataFrame, name: str) -> DataFrame:
    """One metric alone: groups with at least one qualifying view.

    Columns: the group, the metric and ``created_date``, the earliest
    participant creation among the qualifying views.
    """
    m = METRIC_BY_NAME[name]
    values = {"phones": ["telephone"]}.get(m.kind, [m.value] if m.value else [])
    rows = joined_groups(views, participants, [m.flag], values).where(F.col(m.flag))
    created = F.min("p_created").alias("created_date")
    if m.kind == "people":
        agg = F.count(F.lit(1)).alias(m.name)
    elif m.kind == "phones":
        agg = F.count_distinct("telephone").alias(m.name)
    elif m.kind == "views":
        agg = F.sum("n").alias(m.name)
    elif m.kind == "mean":
        agg = rounded_ratio(F.sum(_per_view_value(m)), F.sum("n"), 4).alias(m.name)
    else:
        agg = F.sum(_per_view_value(m)).cast(m.sql_type).alias(m.name)
    return rows.groupBy(*GROUP).agg(agg, created)


def link_views(views: DataFrame, participants: DataFrame) -> DataFrame:
    """Views per link group with its first-seen time ``created_date``.

    The first-seen time is the earliest participant creation over the
    group's views, or the view's own time where no participant matches; it
    may precede the report day.
    """
    rows = joined_groups(views, participants, [], [])
    first = F.coalesce(F.col("p_created"), F.col("first_view"))
    return rows.groupBy(*GROUP).agg(F.sum("n").alias("views"), F.min(first).alias("created_date"))


def _qualifying_views(flag: str) -> Column:
    return F.when(F.col(flag), F.col("n")).otherwise(F.lit(0))


def merge_link_metrics(views: DataFrame, participants: DataFrame) -> DataFrame:
    """All metrics of every link group in one wide row.

    Groups are never merged.  A metric without qualifying views is 0 (money
    0.00), except ``engagement_seconds``, which is then NULL.  ``date`` is
    the group's first-seen time.
    """
    rows = joined_groups(views, participants)
    first = F.coalesce(F.col("p_created"), F.col("first_view"))
    # Only counted phone numbers keep rows of their own.
    phone = F.when(F.col("is_paid_phone") | F.col("is_recurring"), F.col("telephone"))
    per_phone = rows.groupBy(*GROUP, phone.alias("phone")).agg(
        F.sum("n").alias("views"),
        F.min(first).alias("date"),
        F.count_if(F.col("is_lead")).alias("leads"),
        F.count_if(F.col("is_paid")).alias("paid_leads"),
        F.max(F.col("is_paid_phone")).alias("paid_phone"),
        F.max(F.col("is_recurring")).alias("recurring_phone"),
        F.sum(F.when(F.col("has_sms"), _per_view_value(METRIC_BY_NAME["sms_parts"]))).alias("sms_parts"),
        F.sum(_qualifying_views("has_coupon")).alias("giftcards_sent"),
        F.sum(F.when(F.col("has_payment"), _per_view_value(METRIC_BY_NAME["money_received"]))).alias("money"),
        F.sum(F.when(F.col("has_time"), _per_view_value(METRIC_BY_NAME["engagement_seconds"]))).alias("time_sum"),
        F.sum(_qualifying_views("has_time")).alias("time_views"),
        F.sum(_qualifying_views("is_abandoned")).alias("abandoned_transactions"),
        F.sum(_qualifying_views("has_score")).alias("games_finished"),
    )
    merged = per_phone.groupBy(*GROUP).agg(
        F.min("date").alias("date"),
        F.sum("views").alias("views"),
        F.sum("leads").alias("leads"),
        F.sum("paid_leads").alias("paid_leads"),
        F.count_if(F.col("paid_phone")).alias("unique_leads"),
        F.count_if(F.col("recurring_phone")).alias("recuring_leads"),
        F.coalesce(F.sum("sms_parts"), F.lit(0.0)).alias("sms_parts"),
        F.sum("giftcards_sent").alias("giftcards_sent"),
        F.coalesce(F.sum("money"), F.lit(0)).cast("decimal(22,2)").alias("money_received"),
        F.sum("abandoned_transactions").alias("abandoned_transactions"),
        F.sum("games_finished").alias("games_finished"),
        F.sum("time_sum").alias("time_sum"),
        F.sum("time_views").alias("time_views"),
    )
    engagement = F.when(F.col("time_views") > 0, rounded_ratio(F.col("time_sum"), F.col("time_views"), 4))
    return merged.select(
        *GROUP,
        "date",
        "views",
        "leads",
        "paid_leads",
        "unique_leads",
        "recuring_leads",
        F.col("sms_parts").cast("double").alias("sms_parts"),
        "giftcards_sent",
        "money_received",
        "abandoned_transactions",
        "games_finished",
        engagement.cast("decimal(18,4)").alias("engagement_seconds"),
    )
