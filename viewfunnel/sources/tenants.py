"""Tenant scope: which source databases a run covers.

A run covers the tenants of the newest valid uploaded manifest; when that
lists nobody, it falls back to every tenant whose name matches a SQL
``LIKE`` pattern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewfunnel.functions.json_parts import strict_json
from viewfunnel.operators.keys import keep_keys

DEFAULT_PATTERN = "db_practice_%"


def parse_manifest(body):
    """Column: the manifest text as ``array<string>``, NULL unless it is a
    strict JSON array of strings.

    Trailing text, single quotes and NaN are refused.  The
    element types are checked on the variant form, since the string schema
    would quietly turn a number into text.
    """
    arr = strict_json(body, "array<string>")
    kind = F.schema_of_variant(F.try_parse_json(body))
    strings_only = kind.isin("ARRAY<STRING>", "ARRAY<VOID>") & ~F.exists(arr, lambda x: x.isNull())
    return F.when(arr.isNotNull() & F.coalesce(strings_only, F.lit(False)), arr)


def tenant_manifest_scope(tenant_list: DataFrame) -> DataFrame:
    """Tenants of the manifest in force: ``tenant, list_id``.

    The manifest in force is the newest upload (greatest ``listed_at``,
    then ``list_id``) whose body is a JSON array of strings.  Names are kept
    exactly as written; an empty manifest gives no rows.  The newest valid
    upload is picked by a ``max_by`` aggregate, which combines map-side.
    """
    parsed = tenant_list.select("list_id", "listed_at", parse_manifest(F.col("body")).alias("names"))
    valid = parsed.where(F.col("names").isNotNull())
    in_force = valid.agg(
        F.max_by(F.struct("list_id", "names"), F.struct("listed_at", "list_id")).alias("m")
    ).where(F.col("m").isNotNull())
    return (
        in_force.select(F.explode("m.names").alias("tenant"), F.col("m.list_id").alias("list_id"))
        .where(F.col("tenant").isNotNull())
        .dropDuplicates(["tenant"])
    )


def tenant_pattern_scope(*tenant_tables: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Distinct tenants of the given tables whose name is ``LIKE pattern``.

    SQL ``LIKE`` rules: ``_`` is one character, ``%`` any run, everything
    else literal and case-sensitive; the whole name must match.
    """
    names = None
    for table in tenant_tables:
        t = table.select("tenant")
        names = t if names is None else names.unionByName(t)
    return names.where(F.col("tenant").like(pattern)).distinct()


def run_scope(tenant_list: DataFrame, *tenant_tables: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Scope of a run: the manifest's tenants, else the pattern's.

    The manifest table holds one row per upload, so checking whether the
    manifest in force is empty is a tiny action on the driver.
    """
    manifest = tenant_manifest_scope(tenant_list).select("tenant")
    if manifest.limit(1).count() > 0:
        return manifest
    return tenant_pattern_scope(*tenant_tables, pattern=pattern)


def scoped(df: DataFrame, scope: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``tenant`` is in ``scope`` (exact match).

    A scope holds one row per source database, a small set, so it is
    broadcast for the semi-join once its size has been checked.
    """
    return keep_keys(df, scope, "tenant")
