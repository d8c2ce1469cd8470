"""Streams end where the batch jobs end, across restarts and late data."""

import datetime as dt
import os

from pyspark.sql import functions as F

from viewfunnel import schemas, session
from viewfunnel.operators import windows
from viewfunnel.sinks.tables import read_report
from viewfunnel.streaming import jobs
from viewfunnel.streaming.store import VIEW_COLUMNS, append_new_views, stored_views

from golden import TENANT, VIEWS, ts


def _arrive(spark, folder, index, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"chunk_{index:04d}"))


def _glob(folder):
    return os.path.join(folder, "chunk_*", "*.parquet")


# Views in arrival order: repeats of views 1 and 5 arrive in later files,
# view 10 arrives days late, and one view has no time at all.
VIEW_FILES = [
    VIEWS[:6],
    VIEWS[6:10] + [VIEWS[0]],
    VIEWS[10:] + [VIEWS[4], (15, TENANT, 2, "web", 5, None)],
]


def test_view_dedup_and_counts_survive_restart(spark, tmp_path):
    src, base = str(tmp_path / "src"), str(tmp_path / "out")
    for i, rows in enumerate(VIEW_FILES):
        _arrive(spark, src, i, rows, schemas.VIEW)
        stream = jobs.file_stream(spark, _glob(src), schemas.VIEW)
        jobs.view_stream_dedup(stream, f"{base}/store", f"{base}/ckpt").awaitTermination()
        stream = jobs.file_stream(spark, _glob(src), schemas.VIEW)
        jobs.streaming_view_counts(stream, f"{base}/store2", f"{base}/counts", f"{base}/ckpt2").awaitTermination()
    stored = stored_views(spark, f"{base}/store").select(*VIEW_COLUMNS)
    assert stored.count() == 15
    assert stored.select("view_id").distinct().count() == 15
    everything = spark.createDataFrame([r for rows in VIEW_FILES for r in rows], schemas.VIEW)
    want = (
        windows.with_report_day(everything.distinct())
        .groupBy("tenant", "report_day", "campaign_id", F.col("view_r").alias("link"))
        .agg(F.count(F.lit(1)).alias("views"))
    )
    got = spark.read.parquet(f"{base}/counts").select("tenant", "report_day", "campaign_id", "link", "views")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_new_views_go_to_the_store_without_a_work_copy(spark, tmp_path, monkeypatch):
    store, copies = str(tmp_path / "store"), []
    monkeypatch.setattr(session, "work_path", lambda spark, name: copies.append(name) or str(tmp_path / f"copy{len(copies)}"))
    for rows in VIEW_FILES:
        append_new_views(spark.createDataFrame(rows, schemas.VIEW), store)
    assert stored_views(spark, store).count() == 15
    assert copies == []


def _change(cid, pid, op, at, status, amount="10.00"):
    from decimal import Decimal

    if op == "delete":
        image = [None] * 12
    else:
        image = [ts("2025-01-01 00:00:00"), "N", None, "0709", status, None, None, None, None, Decimal(amount), 30, None]
    return (cid, TENANT, pid, op, ts(at), *image)


# Changes in arrival order: participant 4 is deleted, and an older update
# of it arrives afterwards; participant 7 is inserted; participant 2 gets two
# updates that arrive newest first, and one change is delivered twice.
CHANGE_FILES = [
    [_change(1, 2, "update", "2025-02-01 10:00:00", "REFUNDED"), _change(3, 4, "delete", "2025-02-01 12:00:00", None)],
    [_change(2, 2, "update", "2025-02-01 09:00:00", "PENDING"), _change(4, 4, "update", "2025-02-01 11:00:00", "PAID")],
    [_change(5, 7, "insert", "2025-02-01 13:00:00", "PAID"), _change(1, 2, "update", "2025-02-01 10:00:00", "REFUNDED")],
]
