"""Analyses around the report: funnels, inflation, estimates, data quality."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewfunnel.functions.folding import fold_link
from viewfunnel.operators import metrics, windows
from viewfunnel.sources.tables import distinct_changes, distinct_participants, distinct_views
from viewfunnel.session import materialize

GROUP = metrics.GROUP


def tenant_daily_totals(campaign_totals: DataFrame) -> DataFrame:
    """Campaign totals summed per tenant and day."""
    return campaign_totals.groupBy("tenant", "report_day").agg(
        F.count(F.lit(1)).alias("campaigns"),
        *[F.sum(c).alias(c) for c in ["views", "leads", "paid_leads", "sms_parts", "giftcards_sent"]],
        F.sum("money_received").cast("decimal(22,2)").alias("money_received"),
        F.sum("games_finished").alias("games_finished"),
    )


def link_views_folded(views: DataFrame, participants: DataFrame) -> DataFrame:
    """Views and leads per link compared by folded spelling.

    The group key is the folded link; ``link`` shows the group's least raw
    spelling in binary order.  Folding runs on the per-participant view
    groups, far fewer rows than views.
    """
    rows = metrics.joined_groups(views, participants, ["is_lead"], []).withColumn("folded", fold_link(F.col("link")))
    return rows.groupBy("tenant", "report_day", "campaign_id", "folded").agg(
        F.min("link").alias("link"),
        F.sum("n").alias("views"),
        F.count_distinct(F.when(F.col("is_lead"), F.col("participant_id"))).alias("leads"),
    ).drop("folded")


def link_spelling_variants(views: DataFrame) -> DataFrame:
    """Raw links of a campaign that share a folded form with another one."""
    v = distinct_views(views).where(
        F.col("campaign_id").isNotNull() & F.col("view_r").isNotNull() & (F.col("view_r") != "")
    )
    per_link = v.groupBy("tenant", "campaign_id", F.col("view_r").alias("link")).agg(F.count(F.lit(1)).alias("views"))
    per_link = per_link.withColumn("folded", fold_link(F.col("link")))
    forms = per_link.groupBy("tenant", "campaign_id", "folded").agg(F.count(F.lit(1)).alias("variants"))
    shared = forms.where(F.col("variants") > 1)
    return per_link.join(shared, ["tenant", "campaign_id", "folded"]).select(
        "tenant", "campaign_id", "link", "folded", "views", "variants"
    )


def campaign_period_funnel(views: DataFrame, participants: DataFrame) -> DataFrame:
    """Each campaign over the whole period, every person counted once.

    Money sums each distinct paying participant's amount once, however
    often they viewed.  Rows are first rolled up per participant, so the
    final distinct phone count is the only distinct aggregate.
    """
    rows = metrics.joined_groups(views, participants, ["is_lead", "is_paid", "has_payment"], ["telephone", "amount"])
    people = rows.where("campaign_id IS NOT NULL").groupBy("tenant", "campaign_id", "participant_id").agg(
        F.sum("n").alias("views"),
        F.min("report_day").alias("first_day"),
        F.max("report_day").alias("last_day"),
        *[F.max(c).alias(c) for c in ("p_id", "is_lead", "is_paid", "has_payment", "telephone", "amount")],
    )
    known = F.col("p_id").isNotNull()
    return people.groupBy("tenant", "campaign_id").agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum("views").alias("views"),
        F.count_if(known & F.col("is_lead")).alias("leads"),
        F.count_if(known & F.col("is_paid")).alias("paid_leads"),
        F.count_distinct(F.when(known & F.col("is_paid"), F.col("telephone"))).alias("unique_leads"),
        F.coalesce(F.sum(F.when(known & F.col("has_payment"), F.col("amount"))), F.lit(0))
        .cast("decimal(22,2)")
        .alias("money_received"),
    )


def repeat_view_inflation(views: DataFrame, participants: DataFrame) -> DataFrame:
    """Money counted once per view against once per payer, per campaign-day."""
    rows = metrics.joined_groups(views, participants, ["has_payment"], ["amount"]).where("has_payment AND campaign_id IS NOT NULL")
    key = ["tenant", "report_day", "campaign_id"]
    payers = rows.groupBy(*key, "participant_id").agg(F.sum("n").alias("n"), F.max("amount").alias("amount"))
    return payers.groupBy(*key).agg(
        F.sum(F.col("amount").cast("decimal(22,2)") * F.col("n").cast("decimal(20,0)")).cast("decimal(22,2)").alias("money_per_view"),
        F.sum("amount").cast("decimal(22,2)").alias("money_per_payer"),
        (F.sum("n") - F.count(F.lit(1))).alias("extra_views"),
    )


# Registers of a sketch, as a power of two: a standard error of 0.8%.  Up to a
# few thousand values a sketch keeps them apart and is all but exact.
SKETCH_SIZE = 14


def estimated_distinct(column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_SIZE)).cast("double")


def link_leads_approx(views: DataFrame, participants: DataFrame) -> DataFrame:
    """HyperLogLog estimate of distinct leads per link group.

    Repeated views need no removal: they add no people.
    """
    leads = metrics.participant_facts(participants, ["is_lead"], []).where("is_lead").select(
        F.col("p_tenant").alias("tenant"), F.col("p_id").alias("participant_id")
    )
    seen = views.select("tenant", "report_day", "campaign_id", F.col("view_r").alias("link"), "participant_id")
    rows = seen.where("participant_id IS NOT NULL").distinct().join(leads, ["tenant", "participant_id"], "left_semi")
    return rows.groupBy(*GROUP).agg(estimated_distinct("participant_id").alias("leads_estimate"))


def campaign_unique_phones_approx(views: DataFrame, participants: DataFrame) -> DataFrame:
    """HyperLogLog estimate of distinct payer phones per campaign, all days."""
    rows = metrics.joined_groups(views, participants, ["is_paid_phone"], ["telephone"]).where(
        F.col("is_paid_phone") & F.col("campaign_id").isNotNull()
    )
    return rows.groupBy("tenant", "campaign_id").agg(
        estimated_distinct("telephone").alias("phones_estimate")
    )


def dangling_participant_views(views: DataFrame, participants: DataFrame, changes: DataFrame) -> DataFrame:
    """Views pointing to participants missing from their tenant.

    ``resolved_by_insert`` counts those a later ``insert`` of the change
    feed explains; ``negative_ids`` those with an id below zero.
    """
    v = distinct_views(views).where(F.col("participant_id").isNotNull())
    # Counted first, so an id with a great many views is one row per campaign.
    v = v.groupBy("tenant", "campaign_id", "participant_id").agg(F.count(F.lit(1)).alias("n"))
    p = distinct_participants(participants).select("tenant", F.col("id").alias("participant_id"))
    dangling = v.join(p, ["tenant", "participant_id"], "left_anti")
    inserts = (
        distinct_changes(changes)
        .where(F.col("op") == "insert")
        .select("tenant", F.col("id").alias("participant_id"), F.lit(True).alias("inserted"))
        .distinct()
    )
    flagged = dangling.join(inserts, ["tenant", "participant_id"], "left")
    return flagged.groupBy("tenant", "campaign_id").agg(
        F.sum("n").alias("dangling_views"),
        F.sum(F.when(F.col("inserted"), F.col("n")).otherwise(0)).alias("resolved_by_insert"),
        F.sum(F.when(F.col("participant_id") < 0, F.col("n")).otherwise(0)).alias("negative_ids"),
    )


def touched_report_days(views: DataFrame, changes: DataFrame) -> DataFrame:
    """Tenant days with views of participants that the change feed touched."""
    changed = changes.select("tenant", F.col("id").alias("participant_id")).distinct()
    counted = distinct_views(views).groupBy("tenant", "report_day", "participant_id").agg(F.count(F.lit(1)).alias("n"))
    touched = counted.join(changed, ["tenant", "participant_id"], "left_semi")
    return touched.groupBy("tenant", "report_day").agg(
        F.sum("n").alias("n_views"), F.count(F.lit(1)).alias("n_participants")
    )


def view_ingest_validation(raw_views: DataFrame) -> DataFrame:
    """Label every raw view row accepted or quarantined, with a reason.

    ``no_time`` (NULL created), else ``no_campaign`` (NULL campaign), else
    ``repeat`` for every copy of a ``view_id`` beyond the first.  Copies are
    told apart by a row number, stored once with the rows; the first copy is found
    with a grouped minimum, so a view delivered very many times is combined
    map-side instead of gathering in one window partition.
    """
    rows = raw_views.withColumn("_row", F.monotonically_increasing_id()).transform(materialize)
    first = rows.groupBy("view_id").agg(F.min("_row").alias("_first"))
    labelled = rows.join(first, "view_id")
    reason = (
        F.when(F.col("created").isNull(), F.lit("no_time"))
        .when(F.col("campaign_id").isNull(), F.lit("no_campaign"))
        .when(F.col("_row") != F.col("_first"), F.lit("repeat"))
    )
    return labelled.select(*raw_views.columns, reason.isNull().alias("accepted"), reason.alias("reason"))


FEATURES = ["views", "links", "days", "time_spent", "has_score", "is_lead"]


def participant_features(views: DataFrame, participants: DataFrame) -> DataFrame:
    """Behaviour of each participant: views, links, active days, engagement."""
    rows = metrics.joined_groups(views, participants, [], []).where(F.col("p_id").isNotNull())
    behaviour = rows.groupBy("tenant", F.col("participant_id").alias("id")).agg(
        F.sum("n").alias("views"),
        F.count_distinct("campaign_id", "link").alias("links"),
        F.count_distinct("report_day").alias("days"),
    )
    p = metrics.participant_facts(participants).select(
        F.col("p_tenant").alias("tenant"),
        F.col("p_id").alias("id"),
        F.coalesce(F.col("time_spent"), F.lit(0)).cast("double").alias("time_spent"),
        F.col("has_score").cast("double").alias("has_score"),
        F.col("is_lead").cast("double").alias("is_lead"),
        F.col("is_paid").cast("double").alias("label"),
    )
    joined = p.join(behaviour, ["tenant", "id"], "left").fillna(0, subset=["views", "links", "days"])
    return joined.select("tenant", "id", *[F.col(c).cast("double").alias(c) for c in FEATURES], "label")


def conversion_propensity(views: DataFrame, participants: DataFrame, seed: int = 7) -> tuple[DataFrame, float]:
    """Score each participant's chance of paying; return scores and the
    held-out area under the ROC curve.

    A logistic regression on behaviour features is trained on a seeded 80%
    split of participants and evaluated on the rest; every participant is
    then scored.  Training is distributed MLlib work over the feature rows.
    """
    feats = participant_features(views, participants).transform(materialize)
    train, test = feats.randomSplit([0.8, 0.2], seed=seed)
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipe.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(model.transform(test))
    scored = model.transform(feats).select(
        "tenant", "id", vector_to_array("probability")[1].alias("propensity"), *FEATURES, "label"
    )
    return scored, auc


def campaign_day_trend(campaign_totals: DataFrame) -> DataFrame:
    """Each campaign's daily totals with running sums over 7 calendar days.

    The window is partitioned by campaign and ordered by day, so a
    partition holds one row per day the campaign ran, however many views
    the campaign had.
    """
    last_week = Window.partitionBy("tenant", "campaign_id").orderBy(F.unix_date("report_day")).rangeBetween(-6, 0)
    return campaign_totals.select(
        "tenant",
        "campaign_id",
        "report_day",
        "views",
        "leads",
        "paid_leads",
        "money_received",
        F.sum("views").over(last_week).alias("views_7d"),
        F.sum("leads").over(last_week).alias("leads_7d"),
        F.sum("money_received").over(last_week).cast("decimal(22,2)").alias("money_7d"),
    )


def link_first_touch(views: DataFrame, participants: DataFrame) -> DataFrame:
    """Attribute each paying participant to the link of their first view.

    The first view is the earliest timed view of the participant in its
    tenant (ties: lowest ``view_id``), found with a grouped ``min_by`` that
    combines map-side.  Per campaign link: ``payers`` first reached there
    and their ``money``, each payer's amount counted once.
    """
    v = distinct_views(views).where(F.col("created").isNotNull() & F.col("participant_id").isNotNull())
    first = v.groupBy("tenant", "participant_id").agg(
        F.min_by(F.struct("campaign_id", "view_r"), F.struct("created", "view_id")).alias("first")
    )
    payers = (
        participants.select("tenant", "id", "status", "amount")
        .distinct()
        .where((F.col("status") == "PAID") & F.col("amount").isNotNull())
        .select("tenant", F.col("id").alias("participant_id"), "amount")
    )
    touched = first.join(payers, ["tenant", "participant_id"])
    return touched.groupBy("tenant", F.col("first.campaign_id").alias("campaign_id"), F.col("first.view_r").alias("link")).agg(
        F.count(F.lit(1)).alias("payers"), F.sum("amount").cast("decimal(22,2)").alias("money")
    )



SOURCE_TABLES = ["campaign_view", "participant", "participant_update"]
HEALTH_COLUMNS = ["raw_rows", "distinct_rows", "null_key_rows", "dangling_rows", "newest_at"]


def _health_row(source, raw, distinct, null_key, dangling, newest):
    return F.struct(
        F.lit(source).alias("source") if isinstance(source, str) else source.alias("source"),
        raw.cast("long").alias("raw_rows"),
        distinct.cast("long").alias("distinct_rows"),
        null_key.cast("long").alias("null_key_rows"),
        dangling.cast("long").alias("dangling_rows"),
        newest.cast("timestamp_ntz").alias("newest_at"),
    )


def _source_counts(rows: DataFrame, source: str, key: str, event: str) -> DataFrame:
    """Per tenant of one source table: delivered and distinct rows, distinct
    rows without their own id, and the newest event time.

    Identical rows are grouped first (map-side combined, so a row delivered
    many times collapses before the shuffle); the per-tenant sums then run
    on those groups.
    """
    copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.groupBy("tenant").agg(
        _health_row(
            source,
            F.sum("_copies"),
            F.count(F.lit(1)),
            F.count_if(F.col(key).isNull()),
            F.lit(0 if source == "campaign_view" else None),
            F.max(event),
        ).alias("h")
    )


def tenant_source_health(views: DataFrame, participants: DataFrame, changes: DataFrame) -> DataFrame:
    """Health of each tenant's source tables, checked before a report run.

    One row per tenant (found in any of the three sources) and source table:
    ``raw_rows`` as delivered, ``distinct_rows`` after repeated deliveries
    are removed, ``null_key_rows`` among them without their own id,
    ``dangling_rows`` (views only; NULL for the other tables) distinct views
    whose participant is missing from the tenant, and ``newest_at``, the
    newest view, participant or change time.  A tenant absent from a table
    gets zero counts and a NULL ``newest_at`` there, which is how a missing
    export shows up.

    Dangling views are counted per participant first, so a participant with
    a great many views is one row in the anti-join.  Each per-tenant row
    also emits zero rows for all three tables, and one final aggregation
    merges them: every tenant gets a row for every table with no join
    between tenants and tables.
    """
    linked = (
        distinct_views(views)
        .where(F.col("participant_id").isNotNull())
        .groupBy("tenant", "participant_id")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    known = distinct_participants(participants).select("tenant", F.col("id").alias("participant_id")).distinct()
    zero = F.lit(0)
    dangling = (
        linked.join(known, ["tenant", "participant_id"], "left_anti")
        .groupBy("tenant")
        .agg(_health_row("campaign_view", zero, zero, zero, F.sum("views"), F.lit(None)).alias("h"))
    )
    rows = (
        _source_counts(views, "campaign_view", "view_id", "created")
        .unionByName(_source_counts(participants, "participant", "id", "created"))
        .unionByName(_source_counts(changes, "participant_update", "change_id", "changed_at"))
        .unionByName(dangling)
    )
    zeros = [
        _health_row(s, zero, zero, zero, F.lit(0 if s == "campaign_view" else None), F.lit(None)) for s in SOURCE_TABLES
    ]
    spread = rows.select("tenant", F.explode(F.array(F.col("h"), *zeros)).alias("h")).select("tenant", "h.*")
    return spread.groupBy("tenant", "source").agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.sum("null_key_rows").alias("null_key_rows"),
        F.sum("dangling_rows").alias("dangling_rows"),
        F.max("newest_at").alias("newest_at"),
    )


# How many standard deviations hold 95% of a normal distribution.
NORMAL_95 = 1.959964


def conversion_rate_intervals(views: DataFrame, participants: DataFrame) -> DataFrame:
    """Each campaign link's leads per hundred views, with a 95% interval.

    The interval is where the rate falls if as many people are drawn again with
    replacement, each with all their views.  A rate ``r`` is its quantile where
    the sum of ``lead - r * views`` over the people drawn is zero that often.
    That sum is normal for all but small groups, so both limits are the roots of
    a quadratic whose terms are sums over people: one pass instead of repeated
    draws.  A link with too few people for that gets limits within 0 and 100.
    """
    known = windows.with_report_day(views.where(F.col("campaign_id").isNotNull()))
    link = ["tenant", "campaign_id", "link"]
    groups = metrics.joined_groups(known, participants, ["is_lead"], [])
    found = F.col("p_id").isNotNull()
    # Each view without a participant is a person with one view.
    people = groups.groupBy(*link, "p_id").agg(F.sum("n").alias("n"), F.bool_or("is_lead").alias("lead")).select(
        *link,
        "n",
        F.col("lead").cast("double").alias("lead"),
        F.when(found, F.col("n")).otherwise(1).cast("double").alias("own"),
        F.when(found, 1).otherwise(F.col("n")).alias("people"),
    )

    def total(value: Column) -> Column:
        return F.sum(value * F.col("people"))

    lead, own = F.col("lead"), F.col("own")
    sums = people.groupBy(*link).agg(
        F.sum("n").alias("views"), F.sum("lead").cast("long").alias("leads"), F.sum("people").alias("people"),
        total(lead * own).alias("both"), total(own * own).alias("squares"),
    )
    spread = F.lit(NORMAL_95**2)
    weight = 1 + spread / F.col("people")
    a = weight * F.col("views") * F.col("views") - spread * F.col("squares")
    b = weight * F.col("leads") * F.col("views") - spread * F.col("both")
    c = weight * F.col("leads") * F.col("leads") - spread * F.col("leads")
    root = F.sqrt(F.greatest(b * b - a * c, F.lit(0.0)))

    def limit(value: Column, otherwise: float) -> Column:
        return F.when(a > 0, F.least(F.greatest(100 * value / a, F.lit(0.0)), F.lit(100.0))).otherwise(otherwise)

    rate = 100.0 * F.col("leads") / F.col("views")
    return sums.select(*link, "views", "leads", rate.alias("rate"), limit(b - root, 0.0).alias("lower"), limit(b + root, 100.0).alias("upper"))
