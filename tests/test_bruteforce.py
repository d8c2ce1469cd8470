"""Queries without reference SQL, checked against plain Python versions."""

import os
import random
from collections import defaultdict
from pyspark.sql import functions as F
from viewfunnel.operators import analysis, metrics, windows
from viewfunnel.plans import batch


def _components(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for tenant, pid, _, _ in rows:
        parent[(tenant, pid)] = (tenant, pid)
    by_contact = defaultdict(list)
    for tenant, pid, tel, email in rows:
        if tel:
            by_contact[(tenant, "t", tel)].append((tenant, pid))
        if email:
            by_contact[(tenant, "e", email)].append((tenant, pid))
    for members in by_contact.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for node in parent:
        groups[find(node)].append(node)
    out = {}
    for members in groups.values():
        low = min(pid for _, pid in members)
        for tenant, pid in members:
            out[(tenant, pid)] = (low, len(members))
    return out


def test_identity_clusters_on_tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    p = batch._participants(spark, root).distinct()
    rows = [(r.tenant, r.id, r.telephone, r.email) for r in p.select("tenant", "id", "telephone", "email").collect()]
    got = {(r.tenant, r.id): (r.cluster_id, r.cluster_size) for r in batch.supporter_identity_clusters(spark, root).collect()}
    assert got == _components(rows)


def test_approximate_counts_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    exact = {tuple(r[:4]): r.leads for r in batch.link_leads(spark, root).collect()}
    approx = {tuple(r[:4]): r.leads_estimate for r in batch.link_leads_approx(spark, root).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    days = batch._all_days(spark, root)
    rows = metrics.joined_groups(days, batch._participants(spark, root)).where("is_paid_phone AND campaign_id IS NOT NULL")
    phones = {(r.tenant, r.campaign_id): r.n for r in rows.groupBy("tenant", "campaign_id").agg(F.count_distinct("telephone").alias("n")).collect()}
    est = {(r.tenant, r.campaign_id): r.phones_estimate for r in batch.campaign_unique_phones_approx(spark, root).collect()}
    assert phones.keys() == est.keys()
    assert all(abs(est[k] - phones[k]) <= 0.05 * phones[k] for k in phones)


def _behaviour_rows(n):
    """Made-up participants whose chance of paying rises with their views
    and engagement, and their views."""
    import datetime as dt
    from decimal import Decimal

    rng = random.Random(11)
    people, views = [], []
    vid = 0
    for pid in range(n):
        eager = rng.random()
        paid = rng.random() < 0.1 + 0.8 * eager
        people.append(("t", pid, dt.datetime(2025, 1, 1), "N", None, "0701", "PAID" if paid else "PENDING", None, None,
                       None, 0, Decimal("5.00") if paid else None, int(600 * eager + rng.random() * 60), None))
        for _ in range(1 + int(12 * eager)):
            vid += 1
            views.append((vid, "t", 1, "fb", pid, dt.datetime(2025, 2, 1 + rng.randrange(9), 12)))
    return people, views


def test_propensity_recovers_a_planted_signal(spark):
    from viewfunnel import schemas

    people, views = _behaviour_rows(1500)
    v = windows.with_report_day(spark.createDataFrame(views, schemas.VIEW))
    p = spark.createDataFrame(people, schemas.PARTICIPANT)
    scored, auc = analysis.conversion_propensity(v, p)
    # With P(pay | e) = 0.1 + 0.8 e for e uniform on [0, 1], even a scorer
    # that knows e exactly reaches an area under the curve of about 0.77.
    assert auc > 0.7
    assert scored.count() == 1500


def test_propensity_scores_every_participant(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    scored, auc = analysis.conversion_propensity(batch._all_days(spark, root), batch._participants(spark, root))
    assert 0.0 <= auc <= 1.0
    assert scored.count() == batch._participants(spark, root).select("tenant", "id").distinct().count()
    assert scored.where((F.col("propensity") < 0) | (F.col("propensity") > 1) | F.col("propensity").isNull()).count() == 0


def test_day_window_bounds(spark):
    rows = [
        (1, "t", 1, "a", None, "2025-02-01 00:00:00"),
        (2, "t", 1, "a", None, "2025-02-01 23:59:58.999999"),
        (3, "t", 1, "a", None, "2025-02-01 23:59:59"),
        (4, "t", 1, "a", None, "2025-02-01 23:59:59.5"),
        (5, "t", 1, "a", None, "2025-02-02 00:00:00"),
        (6, "t", 1, "a", None, None),
    ]
    df = spark.createDataFrame(rows, "view_id bigint, tenant string, campaign_id bigint, view_r string, participant_id bigint, c string")
    df = df.withColumn("created", F.col("c").cast("timestamp_ntz")).drop("c")
    assert sorted(r.view_id for r in windows.day_window(df, "2025-02-01").collect()) == [1, 2]
    all_days = {r.view_id: str(r.report_day) for r in windows.with_report_day(df).collect()}
    assert all_days == {1: "2025-02-01", 2: "2025-02-01", 5: "2025-02-02"}


def test_tenant_source_health_on_built_rows(spark):
    import datetime as dt

    from viewfunnel import schemas

    t1, t2 = dt.datetime(2025, 2, 1, 10), dt.datetime(2025, 2, 3, 9)
    view = lambda vid, tenant, pid, at: (vid, tenant, 1, "fb", pid, at)
    views = spark.createDataFrame(
        [
            view(1, "a", 10, t1), view(1, "a", 10, t1), view(1, "a", 10, t1),  # delivered three times
            view(2, "a", 99, t2),  # participant 99 is missing from tenant a
            view(3, "a", None, t1),  # anonymous: not dangling
            view(None, "a", 10, t1),  # no view id
            view(4, "b", 10, t1),  # participant 10 exists only in tenant a
            view(5, None, 10, t2),  # no tenant: never matches a participant
        ],
        schemas.VIEW,
    )
    person = lambda tenant, pid, at: (tenant, pid, at) + (None,) * (len(schemas.PARTICIPANT_ATTRS) - 1)
    participants = spark.createDataFrame(
        [person("a", 10, t1), person("a", 10, t1), person("a", None, t2), person("c", 1, t2)], schemas.PARTICIPANT
    )
    change = lambda cid, tenant, at: (cid, tenant, 1, "update", at) + (None,) * len(schemas.PARTICIPANT_ATTRS)
    changes = spark.createDataFrame([change(7, "c", t2), change(None, "c", t1)], schemas.PARTICIPANT_UPDATE)

    got = {
        (r.tenant, r.source): (r.raw_rows, r.distinct_rows, r.null_key_rows, r.dangling_rows, r.newest_at)
        for r in analysis.tenant_source_health(views, participants, changes).collect()
    }
    assert got == {
        ("a", "campaign_view"): (6, 4, 1, 1, t2),
        ("a", "participant"): (3, 2, 1, None, t2),
        ("a", "participant_update"): (0, 0, 0, None, None),
        ("b", "campaign_view"): (1, 1, 0, 1, t1),
        ("b", "participant"): (0, 0, 0, None, None),
        ("b", "participant_update"): (0, 0, 0, None, None),
        ("c", "campaign_view"): (0, 0, 0, 0, None),
        ("c", "participant"): (1, 1, 0, None, t2),
        ("c", "participant_update"): (2, 2, 1, None, t2),
        (None, "campaign_view"): (1, 1, 0, 1, t2),
        (None, "participant"): (0, 0, 0, None, None),
        (None, "participant_update"): (0, 0, 0, None, None),
    }
