"""Erasure, periods, payment times and published rows on small built tables."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import numpy as np

from viewfunnel import schemas
from viewfunnel.operators import analysis, erasure, periods, supporters
from viewfunnel.plans import batch
from viewfunnel.sources.tables import read_table

from golden import TENANT, frames, ts


def _change(cid, pid, op, at, status=None, tenant=TENANT):
    """A made-up change; a delete has no values."""
    image = [None] * 12 if op == "delete" else [ts("2025-01-01"), "N", None, "0709", status, None, None, None, None, Decimal("10.00"), 30, None]
    return (cid, tenant, pid, op, ts(at), *image)


def test_erased_people_leave_every_table(spark, tmp_path):
    views, participants = frames(spark)
    changes = [
        _change(1, 1, "update", "2025-02-02", "PAID"),
        _change(2, 1, "delete", "2025-02-03"),
        _change(3, 2, "delete", "2025-02-03"),
        _change(4, 2, "insert", "2025-02-04", "PAID"),  # back again
        _change(5, 3, "delete", "2025-02-03"),
        _change(6, 3, "insert", "2025-02-03", "PAID"),  # at the same time, but later
        _change(7, 1, "delete", "2025-02-03", tenant="other"),
    ]
    changes = spark.createDataFrame(changes, schemas.PARTICIPANT_UPDATE)
    found = erasure.erase_deleted_participants(views, participants, changes, str(tmp_path / "once"))
    due = {
        ("participant", TENANT): (5, 4, 0),
        ("participant_update", TENANT): (6, 6, 1),
        ("participant_update", "other"): (1, 1, 0),
        ("campaign_view", TENANT): (14, 14, 3),
    }
    assert {(r.table_name, r.tenant): tuple(r)[2:] for r in found.collect()} == due
    clean = [read_table(spark, str(tmp_path / "once"), name) for name in ("campaign_view", "participant", "participant_update")]
    assert clean[0].where("participant_id = 1").count() == 0
    assert {r.id for r in clean[1].collect()} == {2, 3, 4, 5}
    kept = clean[2].where("change_id = 1").first()
    assert (kept.op, kept.id, kept.name, kept.status) == ("update", 1, None, None)
    again = erasure.erase_deleted_participants(*clean, str(tmp_path / "twice")).collect()
    assert all(r.rows_before == r.rows_after and r.rows_cleared == 0 for r in again)


def test_periods_count_everyone_once(spark):
    # Ann comes on days 1, 3 and 12, Bo (a payer) on days 3 and 9; both share a phone.
    seen = [("a", 1), ("a", 3), ("b", 3), ("b", 9), ("a", 12), (None, 20)]
    ids = {"a": 1, "b": 2}
    rows = [(i, TENANT, 7, f"l{i % 2}", ids.get(who), ts(f"2025-01-{day:02} 10:00:00")) for i, (who, day) in enumerate(seen)]
    person = lambda number, status: (TENANT, number, ts("2025-01-01"), "N", None, "07", status, *[None] * 7)
    participants = spark.createDataFrame([person(1, None), person(2, "PAID")], schemas.PARTICIPANT)
    views = spark.createDataFrame(rows + rows[:2], schemas.VIEW).selectExpr("*", "to_date(created) AS report_day")
    found = periods.period_unique_leads(periods.daily_people(views, participants)).collect()
    counts = {(r.report_day.day, r.days): (r.leads, r.paid_leads, r.unique_leads) for r in found}
    assert counts == {
        (1, 1): (1, 0, 0), (1, 7): (1, 0, 0), (1, 28): (1, 0, 0),
        (3, 1): (2, 1, 1), (3, 7): (2, 1, 1), (3, 28): (2, 1, 1),
        (9, 1): (1, 1, 1), (9, 7): (2, 1, 1), (9, 28): (2, 1, 1),
        (12, 1): (1, 0, 0), (12, 7): (2, 1, 1), (12, 28): (2, 1, 1),
        (20, 1): (0, 0, 0), (20, 7): (0, 0, 0), (20, 28): (2, 1, 1),
    }


def test_a_silent_day_is_odd(spark):
    first = dt.date(2025, 1, 6)
    # Another campaign keeps the tenant's days going; the first is silent on day 10.
    rows = [(TENANT, c, first + dt.timedelta(days=d), 100 + d % 3, 5, 0) for c in (1, 2) for d in range(21) if (c, d) != (1, 10)]
    totals = spark.createDataFrame(rows, "tenant string, campaign_id long, report_day date, views long, leads long, paid_leads long")
    found = periods.campaign_odd_days(totals).where("measure = 'views'").collect()
    assert [(r.campaign_id, r.report_day, r.value, r.spread) for r in found] == [(1, first + dt.timedelta(days=10), 0, 1.0)]


def test_share_paid_counts_those_still_watched(spark):
    views = [(i, TENANT, 1, "x", i, ts("2025-01-01 12:00:00")) for i in range(1, 6)] + [(9, TENANT, 1, "x", 1, ts("2025-01-03"))]
    person = lambda number, status: (TENANT, number, ts("2025-01-01"), "N", None, "07", status, *[None] * 7)
    participants = spark.createDataFrame([person(i, "PAID" if i == 5 else None) for i in range(1, 6)], schemas.PARTICIPANT)
    changes = [
        _change(1, 1, "update", "2025-01-03 12:00:00", "PAID"),  # after exactly two days
        _change(2, 2, "delete", "2025-01-04 12:00:00"),  # watched for three days
        _change(3, 3, "update", "2025-01-06 11:00:00", "PAID"),  # within the fifth day
        _change(4, 4, "update", "2025-01-11", "PENDING"),  # still open when the feed ends
    ]
    found = supporters.payment_survival(spark.createDataFrame(views, schemas.VIEW), participants, spark.createDataFrame(changes, schemas.PARTICIPANT_UPDATE))
    rows = [(r.days, r.at_risk, r.payers, round(r.share_paid, 6)) for r in found.orderBy("days").collect()]
    assert rows == [(2, 4, 1, 0.25), (4, 2, 1, 0.625)]


def test_entries_of_one_supporter_merge(spark):
    # Made-up people: 1, 2 and 3 are linked by a phone and then an email.
    def person(number, created, name, email, phone, status=None, amount=None, recurring=None):
        return (TENANT, number, created and ts(created), name, email, phone, status, recurring, None, None, None, amount and Decimal(amount), None, None)

    rows = [
        person(1, "2025-01-03", " Ann ", None, "+46 701", "PAID", "10.00"),
        person(2, "2025-01-01", "A.", " Ann@x.se", "07-01", "PAID", None, "ACTIVE"),
        person(3, None, "Anna", "ann@X.SE ", None, "PAID", "5.50"),
        person(4, "2025-01-01", "", "no address", "none"),
        person(5, "2025-01-01", None, "no address", "none", "paid", "7.00", "ACTIVE"),
    ]
    known = supporters.supporters_of_participants(spark.createDataFrame(rows, schemas.PARTICIPANT))
    found = {r.supporter_id: tuple(r)[2:] for r in supporters.supporter_master(known).collect()}
    assert found == {
        1: (3, "Ann", "ann@x.se", "0701", 2 + 1, Decimal("15.50"), True),
        4: (1, None, None, None, 0, Decimal("0.00"), False),
        5: (1, None, None, None, 0, Decimal("0.00"), True),
    }


def test_every_current_participant_has_one_supporter(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    found = batch.supporter_master(spark, root).collect()
    assert sum(r.participants for r in found) == batch.participant_upsert(spark, root).count()
    assert len({(r.tenant, r.supporter_id) for r in found}) == len(found)


def test_intervals_match_repeated_draws(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    views, participants = read_table(spark, root, "campaign_view"), read_table(spark, root, "participant")
    leads = {(r.tenant, r.id) for r in participants.collect() if (r.telephone, r.name, r.email) != (None, None, None)}
    everyone = {(r.tenant, r.id) for r in participants.select("tenant", "id").collect()}
    own = defaultdict(lambda: defaultdict(int))
    for r in views.where("campaign_id IS NOT NULL AND created IS NOT NULL AND date_format(created, 'HH:mm:ss') < '23:59:59'").distinct().collect():
        person = (r.tenant, r.participant_id)
        own[r.tenant, r.campaign_id, r.view_r][person if person in everyone else r.view_id] += 1
    chance, compared = np.random.default_rng(1), 0
    for row in analysis.conversion_rate_intervals(views, participants).collect():
        people = own.pop(tuple(row)[:3])
        counts = np.array(list(people.values()))
        lead = np.array([person in leads for person in people])
        assert (row.views, row.leads) == (counts.sum(), lead.sum()) and 0 <= row.lower <= row.upper <= 100
        if min(lead.sum(), (~lead).sum()) >= 30 and compared < 40:
            compared += 1
            drawn = chance.integers(0, len(people), (3000, len(people)))
            low, high = np.quantile(100 * lead[drawn].sum(1) / counts[drawn].sum(1), [0.025, 0.975])
            assert max(abs(row.lower - low), abs(row.upper - high)) <= (high - low) / 8
    assert not own and compared >= 5
