"""The streaming jobs: view de-duplication and counts, participant changes,
and the incrementally refreshed report."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from viewfunnel import schemas
from viewfunnel.operators import participants as people
from viewfunnel.operators import report, windows
from viewfunnel.sinks.tables import PARTITIONS
from viewfunnel.sinks.versions import clustered, newest_list, publish, read_published
from viewfunnel.streaming.store import append_new_views, read_or_none, touched_pairs, views_of_pairs
from viewfunnel.session import materialize

STATE_BUCKETS = 16
COUNT_KEY = ["tenant", "report_day", "campaign_id", "link"]


def file_stream(spark: SparkSession, path: str, schema, files_per_batch: int = 1) -> DataFrame:
    """A stream over Parquet files arriving in ``path``, oldest first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _start(stream: DataFrame, handler, checkpoint: str, name: str, available_now: bool, every: str = "1 minute") -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def joined_feeds(**feeds: DataFrame) -> DataFrame:
    """Several streams as one: each row holds a row of one feed, as a struct under
    the feed's name, and NULL for the others."""

    def part(name: str) -> DataFrame:
        own = F.struct(*feeds[name].columns)
        return feeds[name].select(*[(own if kind == name else F.lit(None)).cast(rows.schema).alias(kind) for kind, rows in feeds.items()])

    return reduce(DataFrame.union, map(part, feeds))


def rows_of(batch: DataFrame, feed: str) -> DataFrame:
    """The rows that one feed has in a batch of ``joined_feeds``."""
    return batch.where(F.col(feed).isNotNull()).select(f"{feed}.*")


def _overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (
        clustered(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def view_stream_dedup(views: DataFrame, store_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store each view once, however far apart its repeats arrive.

    Append-only: a batch adds only views the store does not hold.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        append_new_views(batch, store_path)

    return _start(views, handle, checkpoint, "view_stream_dedup", available_now)


def _recount(spark: SparkSession, store_path: str, pairs: DataFrame, counts_path: str) -> None:
    v = views_of_pairs(spark, store_path, pairs)
    counts = v.groupBy("tenant", "report_day", "campaign_id", F.col("view_r").alias("link")).agg(
        F.count(F.lit(1)).alias("views")
    )
    _overwrite_partitions(counts, counts_path, PARTITIONS)


def streaming_view_counts(
    views: DataFrame, store_path: str, counts_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep view counts per link group and day current.

    Each batch stores its new views, then recounts the tenant days they
    fall on from the store, so late views count in their own day and
    repeats never count twice.  Exact distinct counts need no streaming
    state this way, and a replayed batch rewrites the same counts.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        append_new_views(batch, store_path)
        # Of the whole batch: a replayed one may have been stored but not counted.
        pairs = touched_pairs(batch).transform(materialize)
        if pairs.limit(1).count():
            _recount(batch.sparkSession, store_path, pairs, counts_path)

    return _start(views, handle, checkpoint, "streaming_view_counts", available_now)


STATE_PARTITIONS = ["tenant", "bucket"]
STATE = T.StructType(
    [
        T.StructField("tenant", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("src", T.IntegerType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("change_id", T.LongType()),
        T.StructField("op", T.StringType()),
        *schemas.PARTICIPANT_FIELDS,
        T.StructField("bucket", T.IntegerType()),
    ]
)


def _bucket(col="id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(STATE_BUCKETS)).cast("int")


def init_participant_state(participants: DataFrame, state_path: str) -> None:
    """Write the snapshot as the starting state, unless a state exists."""
    spark = participants.sparkSession
    if newest_list(spark, state_path, [STATE[c] for c in STATE_PARTITIONS])[0] is not None:
        return
    empty_changes = spark.createDataFrame([], schemas.PARTICIPANT_UPDATE)
    state = people.latest_state(people.participant_events(participants, empty_changes)).withColumn("bucket", _bucket())
    publish(state.select(*STATE.names), state_path, STATE_PARTITIONS)


def apply_changes(changes: DataFrame, state_path: str) -> DataFrame:
    """Merge a batch of changes into the state table; return touched keys.

    The state keeps, per key, the newest applied event with its order key;
    deletes stay as tombstones, so a change arriving after a newer one of
    the same key, even a newer delete, never overwrites it.  Only the
    ``(tenant, bucket)`` partitions the batch touches are read and
    rewritten.
    """
    spark = changes.sparkSession
    batch = (
        changes.distinct()
        .select("tenant", "id", F.lit(1).alias("src"), "changed_at", "change_id", "op", *schemas.PARTICIPANT_ATTRS)
        .withColumn("bucket", _bucket())
        .transform(materialize)
    )
    if batch.isEmpty():
        return batch.select("tenant", "id")
    state = read_published(spark, state_path, STATE, STATE_PARTITIONS)
    touched = batch.select(*STATE_PARTITIONS).distinct()
    current = state.join(touched, STATE_PARTITIONS, "left_semi").select(*STATE.names)
    merged = people.latest_state(current.unionByName(batch).drop("bucket")).withColumn("bucket", _bucket())
    publish(merged.select(*STATE.names), state_path, STATE_PARTITIONS, touched)
    return batch.select("tenant", "id").distinct()


def read_current_participants(spark: SparkSession, state_path: str) -> DataFrame:
    """The participant table as the state holds it now."""
    return people.current_participants(read_published(spark, state_path, STATE, STATE_PARTITIONS))


def participant_change_stream(
    participants: DataFrame, changes: DataFrame, state_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the current participant table as the change feed streams in."""
    init_participant_state(participants, state_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_changes(batch, state_path)

    return _start(changes, handle, checkpoint, "participant_change_stream", available_now)


def index_participant_days(fresh_views: DataFrame, index_path: str) -> None:
    """Append the (tenant, participant, report day) triples of new views to
    an index bucketed like the participant state, so a change batch finds
    the days to recompute by reading only its own buckets."""
    triples = (
        windows.with_report_day(fresh_views)
        .where(F.col("participant_id").isNotNull())
        .select("tenant", F.col("participant_id").alias("id"), "report_day")
        .distinct()
        .withColumn("bucket", _bucket())
    )
    clustered(triples, ["tenant", "bucket"]).write.mode("append").partitionBy("tenant", "bucket").parquet(index_path)


def days_of_participants(spark: SparkSession, keys: DataFrame, index_path: str) -> DataFrame:
    """Distinct ``(tenant, report_day)`` on which the given participants
    have views, read from the touched buckets of the index only."""
    index = read_or_none(spark, index_path)
    if index is None:
        return spark.createDataFrame([], "tenant string, report_day date")
    keyed = keys.withColumn("bucket", _bucket()).select("tenant", "id", "bucket").distinct()
    return index.join(keyed, ["tenant", "bucket", "id"], "left_semi").select("tenant", "report_day").distinct()


def _refresh_pairs(spark: SparkSession, pairs: DataFrame, view_store: str, state_path: str, report_path: str) -> None:
    """Recompute whole tenant days of the report and replace them."""
    run_ts = dt.datetime.now().replace(microsecond=0)
    views = views_of_pairs(spark, view_store, pairs)
    rows = report.report_from_windowed(views, read_current_participants(spark, state_path), run_ts)
    publish(rows.select(*schemas.REPORT_COLUMNS), report_path, PARTITIONS, pairs)


def incremental_report_refresh(
    views: DataFrame,
    changes: DataFrame,
    participants: DataFrame,
    view_store: str,
    state_path: str,
    report_path: str,
    checkpoint: str,
    available_now: bool = True,
    every: str = "1 minute",
) -> StreamingQuery:
    """Keep the report of every day current as views and changes stream in.

    Both feeds run in one stream, so that one writer publishes the report and
    never from participants that another batch is about to change.  Each batch
    stores its new views, indexes them by participant and day, and merges its
    changes into the participant state.  The tenant days of its views, and all
    on which a changed participant has views, are then recomputed whole and
    published together.  Late views and late changes simply land in their own
    days, and repeated deliveries or a batch run again change nothing.

    With ``available_now`` the stream ends when everything that has arrived is
    in the report; otherwise a batch starts ``every`` so often until the query
    is stopped.
    """
    init_participant_state(participants, state_path)
    index_path = view_store.rstrip("/") + "_participant_days"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new_views = rows_of(batch, "view")
        append_new_views(new_views, view_store)
        # Of the whole batch: one run again may have been stored but neither
        # indexed nor reported.  Days indexed twice are read once.
        index_participant_days(new_views, index_path)
        keys = apply_changes(rows_of(batch, "change"), state_path)
        pairs = touched_pairs(new_views).union(days_of_participants(spark, keys, index_path)).distinct().transform(materialize)
        if not pairs.isEmpty():
            _refresh_pairs(spark, pairs, view_store, state_path, report_path)

    query = _start(joined_feeds(view=views, change=changes), handle, checkpoint, "report_refresh", available_now, every)
    if available_now:
        query.awaitTermination()
    return query
