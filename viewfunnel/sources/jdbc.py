"""Per-tenant relational sources, staged so one failing tenant never fails
the others.

Each tenant keeps its own database with the same tables.  A tenant's table
is read with Spark's partitioned JDBC scan, checked against the declared
schema and staged to Parquet under a run folder; the report then reads the
staged tenants as one table.  A tenant whose read or check fails is
reported failed and simply left out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_tenant_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """One tenant's table with the declared columns and types.

    With ``partition_column`` and bounds the scan is split into
    ``num_partitions`` range queries; filters on the result reach the
    database as ``WHERE`` clauses.
    """
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    if partition_column:
        df = spark.read.jdbc(
            url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
            numPartitions=num_partitions, properties=props,
        )
    else:
        df = spark.read.jdbc(url, table, properties=props)
    wanted = [f for f in schema.fields if f.name != "tenant"]
    missing = [f.name for f in wanted if f.name not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in wanted])


def stage_tenants(
    spark: SparkSession,
    tenants: list[str],
    url_for: Callable[[str], str],
    table: str,
    schema: T.StructType,
    stage_root: str,
    **read_options,
) -> tuple[DataFrame, DataFrame]:
    """Stage ``table`` of every tenant to Parquet; return (rows, status).

    ``rows`` holds the staged tenants with a ``tenant`` column; ``status``
    is one row per tenant, ``ok`` or ``failed`` with the error text.  The
    tenant list is the run's scope, one name per database, so the loop over
    it runs on the driver while each read is a distributed Spark job.
    """
    results = []
    for tenant in tenants:
        target = f"{stage_root}/tenant={tenant}"
        try:
            read_tenant_table(spark, url_for(tenant), table, schema, **read_options).write.mode("overwrite").parquet(target)
            results.append((tenant, "ok", None))
        except Exception as error:  # a tenant's failure must not stop the run
            results.append((tenant, "failed", str(error)))
    status = spark.createDataFrame(results, "tenant string, status string, error string")
    staged = [t for t, s, _ in results if s == "ok"]
    if not staged:
        return spark.createDataFrame([], schema), status
    rows = spark.read.parquet(*[f"{stage_root}/tenant={t}" for t in staged])
    rows = rows.withColumn("tenant", F.regexp_extract(F.input_file_name(), r"tenant=([^/]+)", 1))
    return rows.select(*[f.name for f in schema.fields]), status
