"""The ten participant conditions the report metrics count.

They overlap and are not funnel stages: a payer need not be a lead.  String
tests are exact ('paid' and 'PAID ' are not 'PAID'), and a NULL input makes
a flag false, never NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewfunnel.functions.json_parts import json_parts


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def segment_flags(prefix: str = "") -> dict[str, Column]:
    """The ten flags as columns over participant columns named ``prefix + name``."""

    def c(name: str) -> Column:
        return F.col(prefix + name)

    is_paid = c("status") == "PAID"
    return {
        "is_lead": _flag(c("telephone").isNotNull() | c("name").isNotNull() | c("email").isNotNull()),
        "is_paid": _flag(is_paid),
        "is_paid_phone": _flag(is_paid & c("telephone").isNotNull()),
        "is_recurring": _flag((c("custom_text4") == "ACTIVE") & c("telephone").isNotNull()),
        "has_sms": _flag(c("report_download_email").isNotNull() | c("sms_parts").isNotNull()),
        "has_coupon": _flag(c("coupon_send") == 1),
        "has_payment": _flag(is_paid & c("amount").isNotNull()),
        "has_time": _flag(c("time_spent").isNotNull()),
        "is_abandoned": _flag(c("status").isin("ERROR", "DECLINED")),
        "has_score": _flag(c("points_scored").isNotNull() & (c("points_scored") != "")),
    }


FLAG_NAMES = [
    "is_lead",
    "is_paid",
    "is_paid_phone",
    "is_recurring",
    "has_sms",
    "has_coupon",
    "has_payment",
    "has_time",
    "is_abandoned",
    "has_score",
]


# Participant columns each flag reads.
FLAG_INPUTS = {
    "is_lead": ["telephone", "name", "email"],
    "is_paid": ["status"],
    "is_paid_phone": ["status", "telephone"],
    "is_recurring": ["custom_text4", "telephone"],
    "has_sms": ["report_download_email", "sms_parts"],
    "has_coupon": ["coupon_send"],
    "has_payment": ["status", "amount"],
    "has_time": ["time_spent"],
    "is_abandoned": ["status"],
    "has_score": ["points_scored"],
}


def participant_segments(participants: DataFrame) -> DataFrame:
    """``tenant, id`` and the ten flags, one row per participant row given."""
    return participants.select("tenant", "id", *[v.alias(k) for k, v in segment_flags().items()])


def sms_units(prefix: str = "") -> Column:
    """SMS segments of one view: JSON parts plus the ``sms_parts`` column."""
    return json_parts(F.col(prefix + "report_download_email")) + F.coalesce(
        F.col(prefix + "sms_parts"), F.lit(0)
    ).cast("double")
