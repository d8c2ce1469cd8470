"""Attaching participants to views, always within one tenant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewfunnel import schemas
from viewfunnel.operators.metrics import null_safe_salt
from viewfunnel.sources.tables import distinct_participants, distinct_views

VIEW_COLUMNS = [f.name for f in schemas.VIEW]


def _prefixed(participants: DataFrame) -> DataFrame:
    return distinct_participants(participants).select(
        F.col("tenant").alias("p_tenant"),
        F.col("id").alias("p_id"),
        *[F.col(c).alias("p_" + c) for c in schemas.PARTICIPANT_ATTRS],
    )


def views_with_participants(views: DataFrame, participants: DataFrame) -> DataFrame:
    """Every distinct view with its participant's columns as ``p_*``.

    Keys are ``(tenant, id)``: the same id in another tenant never
    matches.  Anonymous views carry a salted join key, so their NULL key
    does not pile up in one shuffle partition.
    """
    v = distinct_views(views).select(*VIEW_COLUMNS).withColumn("_salt", null_safe_salt("participant_id", ["view_id"]))
    p = _prefixed(participants).withColumn("_p_salt", F.lit(0).cast("long"))
    joined = v.join(
        p,
        (F.col("tenant") == F.col("p_tenant"))
        & (F.col("participant_id") == F.col("p_id"))
        & (F.col("_salt") == F.col("_p_salt")),
        "left",
    )
    return joined.drop("p_tenant", "p_id", "_salt", "_p_salt")


def identified_views(views: DataFrame, participants: DataFrame) -> DataFrame:
    """Distinct views whose participant exists in the same tenant."""
    v = distinct_views(views).select(*VIEW_COLUMNS)
    p = _prefixed(participants)
    return v.join(
        p, (F.col("tenant") == F.col("p_tenant")) & (F.col("participant_id") == F.col("p_id")), "inner"
    ).drop("p_tenant", "p_id")
