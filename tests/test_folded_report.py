"""The report that ignores case and accents."""

import datetime as dt

from pyspark.sql import functions as F

from viewfunnel.operators import report

from golden import TENANT, frames

DAY = "2025-02-01"
RUN = dt.datetime(2025, 2, 2, 6, 0, 0)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_spelling_of_states_changes_nothing(spark):
    views, participants = frames(spark)
    lowered = participants.withColumns({"status": F.lower("status"), "custom_text4": F.initcap("custom_text4")})
    want = _rows(report.campaign_report(views, participants, DAY, RUN))
    assert _rows(report.campaign_report_folded(views, participants, DAY, RUN)) == want
    assert _rows(report.campaign_report_folded(views, lowered, DAY, RUN)) == want


def test_links_that_fold_alike_are_one_group(spark):
    views, participants = frames(spark)
    # Made-up spellings: views 2 and 3 name the link of view 1 in other ways.
    spelt = F.when(F.col("view_id") == 2, "FB").when(F.col("view_id") == 3, "f́b").otherwise(F.col("view_r"))
    got = report.campaign_report_folded(views.withColumn("view_r", spelt), participants, DAY, RUN).where("campaign_id = 1")
    found = {r.link: (r.views, r.leads, r.unique_leads) for r in got.where(F.col("tenant") == TENANT).collect()}
    assert found == {"FB": (4, 2, 1), "sms": (2, 2, 1), "TOTAL (2 links)": (8, 4, 2)}
