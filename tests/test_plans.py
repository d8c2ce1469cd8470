"""Plan shape: filters reach the scan, columns are pruned, no Python in
the report's hot path, and no cartesian products anywhere."""

import os

import pytest

from viewfunnel.operators import metrics, windows
from viewfunnel.plans import batch


def _plan(df):
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_day_filter_reaches_the_scan(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    views = windows.day_window(batch._views(spark, root), "2025-02-01")
    plan = _plan(metrics.merge_link_metrics(views, batch._participants(spark, root)))
    assert "GreaterThanOrEqual(created,2025-02-01T00:00), LessThan(created,2025-02-01T23:59:59)" in plan
    assert plan.count("FileScan parquet [view_id") == 1


def test_link_views_reads_only_needed_columns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = _plan(batch.link_views(spark, root))
    assert "ReadSchema: struct<tenant:string,id:bigint,created:timestamp_ntz>" in plan
    for unused in ["report_download_email", "points_scored", "amount"]:
        assert unused not in plan


@pytest.mark.parametrize("job", [batch.merge_link_metrics, batch.campaign_totals, batch.link_unique_leads])
def test_metrics_stay_on_the_jvm(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "Expand" not in plan


@pytest.mark.parametrize(
    "job",
    [batch.merge_link_metrics, batch.campaign_report, batch.link_labels, batch.tenant_table_scan, batch.report_drift,
     batch.dangling_participant_views, batch.campaign_period_funnel, batch.multi_tenant_report,
     batch.tenant_source_health],
)
def test_no_cartesian_products(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("limit", [0, 100])
def test_keep_keys_matches_a_plain_filter_either_way(spark, limit):
    from viewfunnel.operators.keys import keep_keys

    rows = spark.createDataFrame(
        [("a", 1), ("b", 2), ("a", 3), (None, 4), ("c", 5), ("A", 6)], "tenant string, n int"
    )
    keys = spark.createDataFrame([("a",), ("a",), (None,), ("c",), ("z",)], "tenant string")
    kept = keep_keys(rows, keys, "tenant", limit=limit)
    assert sorted(r.n for r in kept.collect()) == [1, 3, 5]
    if limit > 0:
        assert "BroadcastExchange" in _plan(kept)


def _without_broadcasts(df, action):
    conf = df.sparkSession.conf
    conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return action(df)
    finally:
        conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_views_and_participants_are_shuffled_once_each(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = _without_broadcasts(metrics.joined_groups(batch._all_days(spark, root), batch._participants(spark, root)), _plan)
    assert plan.count("Exchange") == 2


def test_money_of_repeated_views_regroups_payers_only(spark, data_dir):
    plan = _without_broadcasts(batch.repeat_view_inflation(spark, os.path.join(data_dir, "sf0.001")), _plan)
    assert plan.count("Exchange") == 4


def test_conversion_intervals_join_participants_once(spark, data_dir):
    plan = _without_broadcasts(batch.conversion_rate_intervals(spark, os.path.join(data_dir, "sf0.001")), _plan)
    assert plan.count("SortMergeJoin") == 1
