"""Abandoned checkouts: late views and payments, restarts, open deadlines."""

import os

import pyarrow.parquet as pq

from viewfunnel import schemas
from viewfunnel.streaming import checkouts, jobs

from golden import TENANT, ts


def _run(spark, root, participants, base):
    feeds = [jobs.file_stream(spark, f"{root}/{name}*.parquet", schema, 10) for name, schema in checkouts.FEEDS.items()]
    checkouts.abandoned_checkout_stream(*feeds, participants, f"{base}/store", f"{base}/checkpoint")
    return checkouts.abandoned_checkouts(spark, f"{base}/store")


def _change(cid, pid, op, at, status=None):
    return (cid, TENANT, pid, op, ts(at), *[None] * 4, status, *[None] * 7)


def test_late_rows_report_and_withdraw(spark, tmp_path):
    # Made-up visits: 1 is paid in time, though that arrives late; 2 is paid too
    # late; 3's view arrives late; 4 belongs to someone deleted; 5 is still open.
    def arrive(part, steps, views, changes):
        rows = {
            "view_step": [(100 * part + i, TENANT, view, step, ts(at)) for i, (view, step, at) in enumerate(steps)],
            "campaign_view": [(view, TENANT, 1, "fb", who, ts("2025-02-01")) for view, who in views],
            "participant_update": changes,
        }
        for name, schema in checkouts.FEEDS.items():
            frame = spark.createDataFrame(rows[name] * 2, schema)  # delivered twice
            pq.write_table(frame.toArrow(), tmp_path / f"{name}-{part}.parquet")

    snapshot = spark.createDataFrame([(TENANT, i, *[None] * 12) for i in range(1, 6)], schemas.PARTICIPANT)
    day = "2025-02-01 10:00:00"
    arrive(
        1,
        [(1, "checkout", day), (2, "checkout", day), (2, "checkout", "2025-02-01 11:00:00"), (3, "checkout", day), (4, "checkout", day), (5, "checkout", "2025-02-05"), (6, "checkout", day), (1, "game_end", day)],
        [(1, 1), (2, 2), (4, 4), (5, 5), (6, None)],
        [_change(1, 2, "update", "2025-02-02 11:00:01", "PAID"), _change(2, 4, "delete", "2025-02-02"), _change(3, 5, "update", "2025-02-05", "PENDING")],
    )
    found = {r.view_id: r.checkout_at for r in _run(spark, str(tmp_path), snapshot, str(tmp_path / "out")).collect()}
    assert found == {1: ts(day), 2: ts("2025-02-01 11:00:00")}
    arrive(2, [(1, "checkout", day)], [(3, 3)], [_change(4, 1, "update", "2025-02-02 10:00:00", "PAID")])
    found = {r.view_id for r in _run(spark, str(tmp_path), snapshot, str(tmp_path / "out")).collect()}
    assert found == {2, 3}
