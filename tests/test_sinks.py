"""Publishing: day replacement, emptied days, reruns, failed tenants."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from viewfunnel import schemas
from viewfunnel.operators import report
from viewfunnel.plans.refresh import refresh_day
from viewfunnel.sinks import tables

from golden import TENANT, frames

DAY = "2025-02-01"
RUN = dt.datetime(2025, 2, 2, 6, 0, 0)


def _old_rows(spark, tenant, day, n):
    rows = [
        (dt.datetime(2025, 1, 1), i, f"old{i}", 1, 0, 0, 0, 0, 0.0, "0.00%", 0, "0.00", "0", "0s", "0.00%", "02",
         dt.datetime(2025, 1, 1, 1), tenant, dt.date.fromisoformat(day))
        for i in range(n)
    ]
    return spark.createDataFrame(rows, schemas.REPORT)


def _table(spark, path):
    return {tuple(r) for r in tables.read_report(spark, path).drop("created").collect()}


def test_replace_day_keeps_other_days_and_clears_emptied(spark, tmp_path):
    path = str(tmp_path / "report")
    seed = (
        _old_rows(spark, TENANT, DAY, 3)
        .unionByName(_old_rows(spark, TENANT, "2025-01-31", 2))
        .unionByName(_old_rows(spark, "tenant_b", DAY, 2))
        .unionByName(_old_rows(spark, "tenant_c", DAY, 2))
    )
    tables.write_report_table(seed, path)
    views, participants = frames(spark)
    new = report.campaign_report(views, participants, DAY, RUN)
    scope = spark.createDataFrame([(TENANT,), ("tenant_b",)], "tenant string")
    tables.replace_report_day(spark, new, path, scope, DAY)
    first = _table(spark, path)
    tables.replace_report_day(spark, new, path, scope, DAY)
    assert _table(spark, path) == first
    out = tables.read_report(spark, path)
    by_pair = {(r.tenant, str(r.report_day)): r["count"] for r in out.groupBy("tenant", "report_day").count().collect()}
    assert by_pair[(TENANT, DAY)] == new.count() == 9
    assert by_pair[(TENANT, "2025-01-31")] == 2
    assert ("tenant_b", DAY) not in by_pair
    assert by_pair[("tenant_c", DAY)] == 2
    assert out.where((F.col("tenant") == TENANT) & (F.col("report_day") == DAY) & F.col("link").startswith("old")).count() == 0


def test_a_run_that_stops_leaves_the_old_rows(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "report")
    tables.write_report_table(_old_rows(spark, "007", DAY, 3), path)
    before = _table(spark, path)
    # Made-up failure after the new rows are stored, before they are listed.
    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr("pyspark.sql.classic.dataframe.DataFrame.coalesce", lambda *_: (_ for _ in ()).throw(RuntimeError()))
        tables.write_report_table(_old_rows(spark, "008", DAY, 5), path)
    assert _table(spark, path) == before
    assert {r.tenant for r in tables.read_report(spark, path).collect()} == {"007"}


def test_partition_values_come_back_as_they_were(spark, tmp_path):
    path = str(tmp_path / "report")
    names = ["", "a b", "50%", "x:y/z=1", "é", "007", None]
    rows = [_old_rows(spark, name, DAY, 1) for name in names]
    for row in rows:
        tables.replace_report_day(spark, row, path, row.select("tenant"), DAY)
    # A NULL tenant is in no scope, so its rows are not published.
    assert {r.tenant for r in tables.read_report(spark, path).collect()} == set(names[:-1])
    assert tables.read_report(spark, path).where("tenant = ''").count() == 1


def test_reading_opens_only_what_is_in_force(spark, tmp_path):
    path = str(tmp_path / "report")
    tables.write_report_table(_old_rows(spark, TENANT, "2025-01-31", 2), path)
    scope = spark.createDataFrame([(TENANT,)], "tenant string")
    for n in range(1, 6):
        tables.replace_report_day(spark, _old_rows(spark, TENANT, DAY, n), path, scope, DAY)
    # Made-up trace of a writer that stopped before its list was complete.
    os.makedirs(tmp_path / "report" / "versions" / "number=7" / "_temporary")
    current = tables.read_report(spark, path)
    assert current.count() == 7
    assert len({os.path.dirname(file) for file in current.inputFiles()}) == 2
    tables.replace_report_day(spark, _old_rows(spark, TENANT, DAY, 1), path, scope, DAY)
    assert tables.read_report(spark, path).count() == 3


def _write_sources(spark, root, manifest_body):
    views, participants = frames(spark)
    views.write.parquet(os.path.join(root, "campaign_view.parquet"))
    participants.write.parquet(os.path.join(root, "participant.parquet"))
    manifests = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 1), manifest_body), (2, dt.datetime(2025, 1, 2), "[not json")], schemas.TENANT_LIST
    )
    manifests.write.parquet(os.path.join(root, "tenant_list.parquet"))


def test_refresh_day_isolates_missing_tenants(spark, tmp_path):
    root = str(tmp_path / "sources")
    # Made-up manifest: one tenant with data, one that has no source rows.
    _write_sources(spark, root, '["tenant_a", "tenant_gone"]')
    path = str(tmp_path / "report")
    tables.write_report_table(_old_rows(spark, TENANT, DAY, 4).unionByName(_old_rows(spark, "tenant_gone", DAY, 3)), path)
    status = {r.tenant: (r.status, r.report_rows) for r in refresh_day(spark, root, path, DAY, RUN).collect()}
    assert status == {TENANT: ("ok", 9), "tenant_gone": ("missing", 0)}
    out = tables.read_report(spark, path)
    assert out.where(F.col("tenant") == "tenant_gone").count() == 3
    assert out.where(F.col("tenant") == TENANT).count() == 9
    before = _table(spark, path)
    refresh_day(spark, root, path, DAY, RUN)
    assert _table(spark, path) == before


def test_refresh_day_empties_a_day_without_views(spark, tmp_path):
    root = str(tmp_path / "sources")
    _write_sources(spark, root, '["tenant_a"]')
    path = str(tmp_path / "report")
    tables.write_report_table(_old_rows(spark, TENANT, "2025-02-05", 4), path)
    refresh_day(spark, root, path, "2025-02-05", RUN)
    assert tables.read_report(spark, path).where(F.col("report_day") == "2025-02-05").count() == 0


def test_rewrite_deduplicated_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "report")
    rows = _old_rows(spark, TENANT, DAY, 3)
    later = rows.withColumn("created", F.col("created") + F.expr("INTERVAL 1 HOUR")).withColumn("views", F.lit(9).cast("long"))
    tables.write_report_table(rows.unionByName(later), path)
    tables.rewrite_deduplicated(spark, path)
    once = _table(spark, path)
    tables.rewrite_deduplicated(spark, path)
    assert _table(spark, path) == once
    assert len(once) == 3 and {r[3] for r in once} == {9}


def test_a_hot_partition_value_is_written_by_several_tasks(spark, tmp_path):
    # One tenant holds most of the rows; with a small target partition size
    # its rows must be split over several files, and no row may be lost.
    rows = [("hot", i, "x" * 40) for i in range(20000)] + [(f"t{k}", k, "y") for k in range(30)]
    df = spark.createDataFrame(rows, "tenant string, n int, pad string").repartition(8)
    keys = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.parallelismFirst"]
    old = {k: spark.conf.get(k, None) for k in keys}
    spark.conf.set(keys[0], "16k")
    spark.conf.set(keys[1], "false")
    try:
        back = tables.write_table(df, str(tmp_path / "t"), ["tenant"])
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    hot_files = [f for f in os.listdir(tmp_path / "t" / "tenant=hot") if f.endswith(".parquet")]
    assert len(hot_files) > 1
    assert back.count() == len(rows)
    assert back.where("tenant = 'hot'").select("n").distinct().count() == 20000
