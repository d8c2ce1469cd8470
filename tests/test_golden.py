import datetime as dt

from pyspark.sql import functions as F

from viewfunnel.operators import report

from golden import EXPECTED, TENANT, frames

RUN = dt.datetime(2025, 2, 2, 6, 0, 0)


def test_golden_report(spark):
    views, participants = frames(spark)
    out = report.campaign_report(views, participants, "2025-02-01", RUN)
    ordered = out.orderBy("campaign_id", F.col("link").startswith("TOTAL ("), "link")
    rows = [tuple(r)[:16] for r in ordered.collect()]
    for got, want in zip(rows, EXPECTED):
        assert got == want
    assert len(rows) == len(EXPECTED)
    meta = out.select("created", "tenant", "report_day").distinct().collect()
    assert [(m.created, m.tenant, str(m.report_day)) for m in meta] == [(RUN, TENANT, "2025-02-01")]
