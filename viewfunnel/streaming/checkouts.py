"""Checkouts that no payment followed, kept current as the feeds come in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from viewfunnel import schemas
from viewfunnel.session import materialize
from viewfunnel.sinks.versions import clustered, publish, read_published
from viewfunnel.streaming.jobs import _bucket, _start, joined_feeds, rows_of

PART = ["tenant", "bucket"]

# Stored rows; each table is bucketed by the column it is looked up with.
TABLES = {
    "checkouts": ("view_id", "tenant string, view_id long, done_at timestamp_ntz"),
    "views": ("view_id", "tenant string, view_id long, participant_id long, campaign_id long, link string"),
    "visits": ("participant_id", "tenant string, view_id long, participant_id long, campaign_id long, link string, done_at timestamp_ntz"),
    "changes": ("id", "tenant string, id long, changed_at timestamp_ntz, change_id long, op string, status string"),
}
ABANDONED = (
    T.StructType()
    .add("tenant", T.StringType())
    .add("view_id", T.LongType())
    .add("participant_id", T.LongType())
    .add("campaign_id", T.LongType())
    .add("link", T.StringType())
    .add("done_at", T.TimestampNTZType())
    .add("bucket", T.IntegerType())
)


def add_rows(rows: DataFrame, store: str, name: str) -> DataFrame:
    """Append rows to a stored table; return them with their bucket.

    A batch that is run again stores its rows twice; readers take each once.
    """
    key, _ = TABLES[name]
    new = rows.distinct().withColumn("bucket", _bucket(key)).transform(materialize)
    clustered(new, PART).write.mode("append").partitionBy(*PART).parquet(f"{store}/{name}")
    return new


def stored(spark: SparkSession, store: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name][1] + ", bucket int").parquet(f"{store}/{name}").distinct()


def unpaid_at_deadline(visits: DataFrame, events: DataFrame) -> DataFrame:
    """The ``visits`` whose participant exists a day after the checkout, and
    isn't ``PAID`` then.

    What counts is the participant's last event by that time: a snapshot row,
    which has no ``changed_at``, or a change.
    """
    known = events.select("tenant", F.col("id").alias("participant_id"), F.struct("changed_at", "change_id").alias("at"), "op", "status")
    before = visits.join(known, ["tenant", "participant_id"]).where("at.changed_at IS NULL OR at.changed_at <= done_at + INTERVAL 1 DAY")
    last = before.groupBy(*visits.columns).agg(F.max_by(F.struct("op", "status"), "at").alias("last"))
    return last.where("last.op <> 'delete' AND NOT last.status <=> 'PAID'").select(*visits.columns)


def abandoned_checkout_stream(
    steps: DataFrame,
    views: DataFrame,
    changes: DataFrame,
    participants: DataFrame,
    store: str,
    checkpoint: str,
    available_now: bool = True,
    every: str = "1 minute",
) -> StreamingQuery:
    """Keep the checkouts that weren't followed by a payment within a day.

    The three feeds run in one stream and may be late against each other: a
    checkout is joined to its view when the second of them arrives.  Whenever a
    participant gets a new visit or change, the visits in their bucket are
    judged again, so a payment that arrives late withdraws what was reported.
    Read the result with ``abandoned_checkouts``, which leaves out checkouts
    whose day isn't over.  A batch that is run again changes nothing.
    """
    snapshot = participants.select(
        "tenant", "id", F.lit(None).cast("timestamp_ntz").alias("changed_at"), F.lit(None).cast("long").alias("change_id"), F.lit("snapshot").alias("op"), "status"
    ).withColumn("bucket", _bucket())

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        taken = rows_of(batch, "step").where("step = 'checkout' AND done_at IS NOT NULL")
        checkouts = add_rows(taken.select("tenant", "view_id", "done_at"), store, "checkouts")
        seen = rows_of(batch, "view").where("participant_id IS NOT NULL")
        new_views = add_rows(seen.select("tenant", "view_id", "participant_id", "campaign_id", F.col("view_r").alias("link")), store, "views")
        key = [*PART, "view_id"]
        pairs = checkouts.join(stored(spark, store, "views"), key).unionByName(stored(spark, store, "checkouts").join(new_views, key))
        visits = add_rows(pairs.select(*ABANDONED.names[:-1]), store, "visits")
        changed = add_rows(rows_of(batch, "change").select("tenant", "id", "changed_at", "change_id", "op", "status"), store, "changes")
        touched = visits.select(*PART).union(changed.select(*PART)).distinct().transform(materialize)
        if touched.isEmpty():
            return
        events = snapshot.unionByName(stored(spark, store, "changes")).join(touched, PART, "left_semi").drop("bucket")
        judged = unpaid_at_deadline(stored(spark, store, "visits").join(touched, PART, "left_semi"), events)
        publish(judged.select(*ABANDONED.names), f"{store}/abandoned", PART, touched)

    feeds = joined_feeds(step=steps, view=views, change=changes)
    query = _start(feeds, handle, checkpoint, "abandoned_checkouts", available_now, every)
    if available_now:
        query.awaitTermination()
    return query


def abandoned_checkouts(spark: SparkSession, store: str) -> DataFrame:
    """One row per view with an abandoned checkout, and the time of its latest.

    The change feed tells how late it is: checkouts less than a day before its
    newest change may still be paid and don't show.
    """
    now = stored(spark, store, "changes").agg(F.max("changed_at")).first()[0]
    rows = read_published(spark, f"{store}/abandoned", ABANDONED, PART)
    over = rows.where(F.expr("done_at + INTERVAL 1 DAY") <= F.lit(now).cast("timestamp_ntz"))
    return over.groupBy("tenant", "view_id", "participant_id", "campaign_id", "link").agg(F.max("done_at").alias("checkout_at"))


FEEDS = {"view_step": schemas.VIEW_STEP, "campaign_view": schemas.VIEW, "participant_update": schemas.PARTICIPANT_UPDATE}
