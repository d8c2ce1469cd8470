"""Publishing a tenant's day report into its relational database.

Spark writes the rows to a staging table in bulk (committing per
partition); a single short transaction then deletes the day's rows from
the target and copies the staged rows in, so readers of the target see the
old day or the new day, never a mix.  The transaction runs through a
DB-API connection supplied by the caller.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewfunnel import schemas
from viewfunnel.operators.windows import day_literal
from viewfunnel.session import materialize


def publish_report_jdbc(
    report: DataFrame,
    tenant: str,
    day,
    url: str,
    connect: Callable[[], object],
    table: str = "dashboard_report",
    properties: dict[str, str] | None = None,
) -> int:
    """Replace ``day`` of ``tenant`` in ``table``; return the rows inserted.

    The target holds the report columns including ``report_day`` (the
    first-seen ``date`` cannot identify a run's rows).  With no new rows the
    day is still cleared and nothing is inserted.  The staging table is
    created by this call and dropped by it.
    """
    rows = report.where((F.col("tenant") == tenant) & (F.col("report_day") == day_literal(day)))
    rows = rows.select(*[c for c in schemas.REPORT_COLUMNS if c != "tenant"]).transform(materialize)
    count = rows.count()
    staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
    if count:
        rows.write.jdbc(url, staging, mode="overwrite", properties=properties or {})
    columns = ", ".join(c for c in schemas.REPORT_COLUMNS if c != "tenant")
    conn = connect()
    try:
        cur = conn.cursor()
        cur.execute(f"DELETE FROM {table} WHERE report_day = %s", (str(day)[:10],))
        if count:
            cur.execute(f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        if count:
            cleanup = conn.cursor()
            cleanup.execute(f"DROP TABLE {staging}")
            conn.commit()
        conn.close()
    return count
