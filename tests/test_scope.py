"""Tenant scope: manifest parsing and SQL LIKE matching, on odd inputs."""

import datetime as dt

from viewfunnel import schemas
from viewfunnel.sources import tenants


def _manifests(spark, rows):
    return spark.createDataFrame(
        [(i, dt.datetime.fromisoformat(at), body) for i, at, body in rows], schemas.TENANT_LIST
    )


def _names(df):
    return sorted((r.tenant, r.list_id) for r in df.collect())


def test_newest_valid_manifest_wins(spark):
    # Made-up uploads: the newest ones are invalid in different ways.
    rows = [
        (1, "2025-01-01 00:00:00", '["a", "b"]'),
        (2, "2025-01-03 00:00:00", '[\n  "c",\n  "d",\n  "c",\n  " e "\n]'),
        (3, "2025-01-04 00:00:00", '["x", 1]'),
        (4, "2025-01-05 00:00:00", '["x"] trailing'),
        (5, "2025-01-06 00:00:00", "[unquoted]"),
        (6, "2025-01-07 00:00:00", None),
        (7, "2025-01-08 00:00:00", '{"tenants": ["x"]}'),
        (8, "2025-01-09 00:00:00", "['x']"),
        (9, "2025-01-10 00:00:00", '["x", null]'),
    ]
    assert _names(tenants.tenant_manifest_scope(_manifests(spark, rows))) == [(" e ", 2), ("c", 2), ("d", 2)]


def test_ties_on_upload_time_take_the_greater_id(spark):
    rows = [(4, "2025-01-01 00:00:00", '["a"]'), (9, "2025-01-01 00:00:00", '["b"]'), (2, "2024-12-01 00:00:00", '["c"]')]
    assert _names(tenants.tenant_manifest_scope(_manifests(spark, rows))) == [("b", 9)]


def test_empty_manifest_in_force_gives_no_tenants(spark):
    rows = [(1, "2025-01-01 00:00:00", '["a"]'), (2, "2025-01-02 00:00:00", "[]")]
    assert _names(tenants.tenant_manifest_scope(_manifests(spark, rows))) == []
    assert _names(tenants.tenant_manifest_scope(_manifests(spark, [(1, "2025-01-01 00:00:00", "nope")]))) == []


def test_like_pattern_rules(spark):
    names = ["db_practice_varnolo", "db_practice2_ostmora", "db_practicexlindra", "DB_PRACTICE_GRENDALO",
             "db_staging_varnolo", "db_practice_", "db_practice", "xdb_practice_a", "db_practice_a\\b"]
    views = spark.createDataFrame([(n,) for n in names], "tenant string")
    empty = spark.createDataFrame([], "tenant string")
    got = sorted(r.tenant for r in tenants.tenant_pattern_scope(views, empty).collect())
    assert got == sorted(["db_practice_varnolo", "db_practice2_ostmora", "db_practicexlindra", "db_practice_", "db_practice_a\\b"])


def test_run_scope_falls_back_to_the_pattern(spark):
    views = spark.createDataFrame([("db_practice_a",), ("other",)], "tenant string")
    empty_manifest = _manifests(spark, [(1, "2025-01-01 00:00:00", "[]")])
    assert [r.tenant for r in tenants.run_scope(empty_manifest, views).collect()] == ["db_practice_a"]
    listed = _manifests(spark, [(1, "2025-01-01 00:00:00", '["other", "ghost"]')])
    assert sorted(r.tenant for r in tenants.run_scope(listed, views).collect()) == ["ghost", "other"]
