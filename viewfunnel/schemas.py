"""Declared schemas of the tables the jobs read and write.

Sources are always read with these schemas, never inferred, so a tenant
export with a drifting column type fails loudly at the scan instead of
producing silently different numbers.
"""

from pyspark.sql import types as T

VIEW = T.StructType(
    [
        T.StructField("view_id", T.LongType()),
        T.StructField("tenant", T.StringType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("view_r", T.StringType()),
        T.StructField("participant_id", T.LongType()),
        T.StructField("created", T.TimestampNTZType()),
    ]
)

VIEW_STEP = T.StructType(
    [
        T.StructField("step_id", T.LongType()),
        T.StructField("tenant", T.StringType()),
        T.StructField("view_id", T.LongType()),
        T.StructField("step", T.StringType()),
        T.StructField("done_at", T.TimestampNTZType()),
    ]
)

PARTICIPANT_FIELDS = [
    T.StructField("created", T.TimestampNTZType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("telephone", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("custom_text4", T.StringType()),
    T.StructField("report_download_email", T.StringType()),
    T.StructField("sms_parts", T.IntegerType()),
    T.StructField("coupon_send", T.IntegerType()),
    T.StructField("amount", T.DecimalType(12, 2)),
    T.StructField("time_spent", T.IntegerType()),
    T.StructField("points_scored", T.StringType()),
]

PARTICIPANT_ATTRS = [f.name for f in PARTICIPANT_FIELDS]

PARTICIPANT = T.StructType(
    [T.StructField("tenant", T.StringType()), T.StructField("id", T.LongType())]
    + PARTICIPANT_FIELDS
)

PARTICIPANT_UPDATE = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("tenant", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
    ]
    + PARTICIPANT_FIELDS
)

TENANT_LIST = T.StructType(
    [
        T.StructField("list_id", T.LongType()),
        T.StructField("listed_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

# The published report: 17 columns in the order the dashboard reads them
# (the misspellings recuring_leads and avarage_payment are part of the
# published format), then the two partition columns.
REPORT = T.StructType(
    [
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("link", T.StringType()),
        T.StructField("views", T.LongType()),
        T.StructField("leads", T.LongType()),
        T.StructField("paid_leads", T.LongType()),
        T.StructField("unique_leads", T.LongType()),
        T.StructField("recuring_leads", T.LongType()),
        T.StructField("sms_parts", T.DoubleType()),
        T.StructField("conversion_rate", T.StringType()),
        T.StructField("giftcards_sent", T.LongType()),
        T.StructField("money_received", T.StringType()),
        T.StructField("avarage_payment", T.StringType()),
        T.StructField("engagement_time", T.StringType()),
        T.StructField("answers_percentage", T.StringType()),
        T.StructField("games_finished", T.StringType()),
        T.StructField("created", T.TimestampNTZType()),
        T.StructField("tenant", T.StringType()),
        T.StructField("report_day", T.DateType()),
    ]
)

REPORT_COLUMNS = [f.name for f in REPORT]

SCHEMAS = {
    "campaign_view": VIEW,
    "view_step": VIEW_STEP,
    "participant": PARTICIPANT,
    "participant_update": PARTICIPANT_UPDATE,
    "tenant_list": TENANT_LIST,
    "dashboard_report": REPORT,
}
