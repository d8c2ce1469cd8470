"""Following people over time: who comes back, who pays when, whom to remind,
and how the recurring supporters come and go.

Repeated deliveries need no removal here unless rows are counted: a maximum
or a set is the same with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewfunnel.operators.participants import linked_by_contacts
from viewfunnel.sources.tables import distinct_views

KEY = ["tenant", "id"]


def participant_events(participants: DataFrame, changes: DataFrame, columns: list[str]) -> DataFrame:
    """Snapshot rows and changes with only the given participant columns.

    ``at`` orders a participant's events: the snapshot, then the changes.
    """
    snapshot_at = F.struct(F.lit(0).alias("src"), F.lit(None).cast("timestamp_ntz").alias("changed_at"), F.lit(None).cast("long").alias("change_id"))
    snapshot = participants.select(*KEY, snapshot_at.alias("at"), F.lit("snapshot").alias("op"), *columns)
    changed_at = F.struct(F.lit(1).alias("src"), "changed_at", "change_id")
    return snapshot.unionByName(changes.select(*KEY, changed_at.alias("at"), "op", *columns))


def current_values(participants: DataFrame, changes: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns of each participant's current row; deleted ones go."""
    events = participant_events(participants, changes, columns)
    last = events.groupBy(*KEY).agg(F.max_by(F.struct("op", *columns), "at").alias("last"))
    return last.where("last.op <> 'delete'").select(*KEY, *[F.col("last")[c].alias(c) for c in columns])


def supporter_retention(views: DataFrame, participants: DataFrame) -> DataFrame:
    """How many participants first seen in a week have views in later weeks.

    Weeks start on Monday.  Each participant's views shrink to the set of
    weeks they fall in before anything is joined.
    """
    seen = views.where(F.col("created").isNotNull() & F.col("participant_id").isNotNull())
    day = F.to_date("created")
    weeks = seen.groupBy("tenant", F.col("participant_id").alias("id")).agg(F.collect_set(F.date_sub(day, F.weekday(day))).alias("weeks"))
    known = weeks.join(participants.select(*KEY).distinct(), KEY, "left_semi")
    each = known.select("tenant", F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    counted = each.groupBy("tenant", "cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("returned"))
    # Everyone has a view in the cohort week, so its count is the largest.
    size = F.max("returned").over(Window.partitionBy("tenant", "cohort_week"))
    return counted.select("tenant", "cohort_week", "weeks_later", size.alias("cohort_size"), "returned")


def payment_lead_time(views: DataFrame, participants: DataFrame, changes: DataFrame) -> DataFrame:
    """Median time and views from first seeing a campaign to paying.

    A payment is the first change to status ``PAID``; participants who had paid
    in the snapshot have no known time and are left out.  A median is the
    smallest value that at least half of a campaign's payers don't exceed.
    """
    paid = F.col("status") == "PAID"
    unknown = participants.where(paid).select(*KEY).distinct()
    payments = changes.where(paid & (F.col("op") != "delete")).groupBy(*KEY).agg(F.min("changed_at").alias("paid_at"))
    payments = payments.join(unknown, KEY, "left_anti").withColumnRenamed("id", "participant_id")
    seen = views.where(F.col("created").isNotNull() & F.col("campaign_id").isNotNull() & F.col("participant_id").isNotNull())
    before = distinct_views(seen).join(payments, ["tenant", "participant_id"]).where("created <= paid_at")
    payers = before.groupBy("tenant", "campaign_id", "participant_id", "paid_at").agg(
        F.min("created").alias("first"), F.count(F.lit(1)).alias("views")
    )
    timed = payers.withColumn("seconds", F.timestamp_diff("SECOND", "first", "paid_at"))

    def median(column: str) -> Column:
        return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {column})").cast("long")

    return timed.groupBy("tenant", "campaign_id").agg(
        F.count(F.lit(1)).alias("payers"), median("seconds").alias("median_seconds"), median("views").alias("median_views")
    )


def payment_survival(views: DataFrame, participants: DataFrame, changes: DataFrame) -> DataFrame:
    """What share of a campaign's visitors have paid after so many days, by the
    Kaplan-Meier estimate.

    A person starts at their first view of the campaign and pays at the first
    change to ``PAID``.  Who hasn't paid is watched until they are deleted or the
    change feed ends, and counts among those at risk until then.  People who had
    paid in the snapshot, or whose end comes before their start, are left out.
    Both feeds shrink to a row per person before they meet.
    """
    until = changes.agg(F.max("changed_at").alias("until")).first()["until"]
    events = participant_events(participants, changes, ["status"])
    image, paid, changed_at = F.col("op") != "delete", F.col("status") == "PAID", F.col("at.changed_at")
    people = events.groupBy(*KEY).agg(
        F.bool_or(image).alias("known"),
        F.bool_or((F.col("op") == "snapshot") & F.coalesce(paid, F.lit(False))).alias("before"),
        F.min(F.when(image & paid, changed_at)).alias("paid_at"),
        F.max(F.struct("at", "op")).alias("last"),
    )
    gone = F.when(F.col("last.op") == "delete", F.col("last.at.changed_at")).otherwise(F.lit(until).cast("timestamp_ntz"))
    watched = people.where("known AND NOT before").select(
        "tenant", F.col("id").alias("participant_id"), F.col("paid_at").isNotNull().alias("paid"), F.coalesce("paid_at", gone).alias("end")
    )
    seen = views.where(F.col("created").isNotNull() & F.col("campaign_id").isNotNull() & F.col("participant_id").isNotNull())
    starts = seen.groupBy("tenant", "campaign_id", "participant_id").agg(F.min("created").alias("start"))
    timed = starts.join(watched, ["tenant", "participant_id"]).where("end >= start")
    days = timed.groupBy("tenant", "campaign_id", F.timestamp_diff("DAY", "start", "end").cast("int").alias("days")).agg(
        F.count(F.lit(1)).alias("ended"), F.count_if("paid").alias("payers")
    )
    # One row per campaign and day count from here on.
    campaign = Window.partitionBy("tenant", "campaign_id")
    at_risk = F.sum("ended").over(campaign.orderBy(F.desc("days")))
    risky = days.withColumn("at_risk", at_risk).where("payers > 0")
    unpaid = F.product(1 - F.col("payers") / F.col("at_risk")).over(campaign.orderBy("days"))
    return risky.select("tenant", "campaign_id", "days", "at_risk", "payers", (1 - unpaid).alias("share_paid"))


def dialled_number(telephone: Column) -> Column:
    """A phone number without separators and in its domestic form; NULL when
    the text holds no digit."""
    number = F.regexp_replace(F.regexp_replace(telephone, "[^0-9+]", ""), r"^\+46", "0")
    return F.when(telephone.rlike("[0-9]"), number)


def payment_reminder_list(views: DataFrame, participants: DataFrame, changes: DataFrame) -> DataFrame:
    """Phone numbers with a failed payment and none that went through.

    Each comes with the latest timed view of its failed participants.  Views
    shrink to one row per participant before they are joined.
    """
    people = current_values(participants, changes, ["telephone", "status"])
    people = people.select(*KEY, dialled_number(F.col("telephone")).alias("phone"), "status").where(
        F.col("phone").isNotNull() & F.col("status").isin("PAID", "ERROR", "DECLINED")
    )
    latest = (
        views.where(F.col("created").isNotNull() & F.col("participant_id").isNotNull())
        .groupBy("tenant", F.col("participant_id").alias("id"))
        .agg(F.max(F.struct("created", "view_id", "participant_id", "campaign_id", "view_r")).alias("view"))
    )
    failed = F.col("status") != "PAID"
    per_phone = people.join(latest, KEY, "left").groupBy("tenant", "phone").agg(
        F.bool_or(~failed).alias("paid"), F.min(F.when(failed, F.col("id"))).alias("id"), F.max(F.when(failed, F.col("view"))).alias("view")
    )
    return per_phone.where("NOT paid").select(
        "tenant",
        "phone",
        F.coalesce("view.participant_id", "id").alias("participant_id"),
        "view.campaign_id",
        F.col("view.view_r").alias("link"),
        F.col("view.created").alias("last_view"),
    )


def supporters_of_participants(current: DataFrame) -> DataFrame:
    """The ``current`` participants with ``supporter_id``, and their phone and
    email in one spelling.

    Participants with the same phone or email are one supporter, known by their
    smallest id.
    """
    address = F.lower(F.trim("email"))
    people = current.withColumns({"phone": dialled_number(F.col("telephone")), "email": F.when(address.contains("@"), address)})
    labels = linked_by_contacts(people, ["phone", "email"])
    return people.join(labels, KEY).withColumnRenamed("label", "supporter_id")


def supporter_master(people: DataFrame) -> DataFrame:
    """One record per supporter of ``supporters_of_participants``.

    Name, email and phone each come from the newest participant who has one
    (unknown times are oldest, ties go to the greatest id).
    """

    def newest(column: str, value: Column) -> Column:
        return F.max(F.when(value.isNotNull(), F.struct("created", "id", value.alias("value"))))["value"].alias(column)

    name, paid = F.trim("name"), F.col("status") == "PAID"
    money = F.coalesce(F.sum(F.when(paid, F.col("amount"))), F.lit(0)).cast("decimal(22,2)")
    recurring = F.coalesce(F.col("custom_text4") == "ACTIVE", F.lit(False)) & F.col("telephone").isNotNull()
    return people.groupBy("tenant", "supporter_id").agg(
        F.count(F.lit(1)).alias("participants"),
        newest("name", F.when(name != "", name)),
        newest("email", F.col("email")),
        newest("phone", F.col("phone")),
        F.count_if(paid).alias("payments"),
        money.alias("money"),
        F.bool_or(recurring).alias("recurring"),
    )


def recurring_supporter_movement(participants: DataFrame, changes: DataFrame) -> DataFrame:
    """Recurring supporters per tenant and day of change: how many there were,
    joined, left, and were there at its end.

    Each participant's changes shrink to their state at the end of each day
    before days are compared, so a window holds one row per day.  The snapshot
    is a day of its own before all others (NULL).
    """
    events = participant_events(participants, changes, ["custom_text4", "telephone"])
    active = (F.col("op") != "delete") & F.col("telephone").isNotNull() & F.coalesce(F.col("custom_text4") == "ACTIVE", F.lit(False))
    states = events.select(*KEY, F.to_date("at.changed_at").alias("day"), "at", F.struct("op", active.alias("active")).alias("state"))
    ends = states.groupBy(*KEY, "day").agg(F.max_by("state", "at").alias("state")).select(*KEY, "day", "state.op", "state.active")
    before = F.coalesce(F.lag("active").over(Window.partitionBy(*KEY).orderBy("day")), F.lit(False))
    moved = ends.withColumn("before", before)
    days = moved.groupBy("tenant", "day").agg(
        F.count_if(F.col("active") & ~F.col("before")).alias("joined"),
        F.count_if(~F.col("active") & F.col("before")).alias("lost"),
        F.count_if(F.col("before") & (F.col("op") == "delete")).alias("lost_deleted"),
    )
    closing = F.sum(F.col("joined") - F.col("lost")).over(Window.partitionBy("tenant").orderBy("day"))
    return days.withColumn("closing", closing).where(F.col("day").isNotNull()).select(
        "tenant", "day", (F.col("closing") - F.col("joined") + F.col("lost")).alias("opening"), "joined", "lost", "lost_deleted", "closing"
    )


FUNNEL = ["game_start", "game_end", "contact_open", "contact_sent", "checkout"]


def view_step_funnel(views: DataFrame, steps: DataFrame) -> DataFrame:
    """Views per campaign link and how many reach each step of the funnel.

    A view reaches a step if it took that one and all before it at times that
    never decrease.  The earliest time that continues the sequence is found
    step by step over the view's own rows.
    """
    own = Window.partitionBy("tenant", "view_id")
    timed = steps.where(F.col("done_at").isNotNull() & F.col("step").isin(FUNNEL)).select("tenant", "view_id", "step", "done_at")
    for i, name in enumerate(FUNNEL):
        follows = F.col("step") == name
        if i:
            follows = follows & (F.col("done_at") >= F.col(f"_{FUNNEL[i - 1]}"))
        timed = timed.withColumn(f"_{name}", F.min(F.when(follows, F.col("done_at"))).over(own))
    reached = timed.groupBy("tenant", "view_id").agg(*[F.max(F.col(f"_{name}").isNotNull()).alias(name) for name in FUNNEL])
    seen = distinct_views(views.where(F.col("campaign_id").isNotNull()))
    return seen.join(reached, ["tenant", "view_id"], "left").groupBy("tenant", "campaign_id", F.col("view_r").alias("link")).agg(
        F.count(F.lit(1)).alias("views"), *[F.count_if(F.col(name)).alias(name) for name in FUNNEL]
    )
