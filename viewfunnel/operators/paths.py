"""What visitors' paths tell: which links payers depend on, and which step
sequences many visits share."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewfunnel.operators.sequences import sequence_within_keys
from viewfunnel.session import materialize, share_package
from viewfunnel.sources.tables import distinct_views

CAMPAIGN = ["tenant", "campaign_id"]


def link_moves(views: DataFrame, participants: DataFrame) -> DataFrame:
    """How often people move from one link of a campaign to another, and where
    their paths begin and end.

    Returns ``tenant, campaign_id, kind, link, target, n``.  ``kind`` is
    ``start`` (a path begins at ``link``), ``move`` (it goes on to ``target``),
    ``paid`` or ``lost`` (it ends at ``link``).  A path holds a person's views of
    the campaign in order of time; views of the same link in a row are one stop.
    A person with very many views is spread over several tasks.
    """
    known = participants.groupBy("tenant", F.col("id").alias("participant_id")).agg(
        F.coalesce(F.bool_or(F.col("status") == "PAID"), F.lit(False)).alias("paid")
    )
    seen = distinct_views(views.where(F.col("created").isNotNull() & F.col("campaign_id").isNotNull()))
    stops = seen.join(known, ["tenant", "participant_id"]).select(
        *CAMPAIGN, "participant_id", "created", "view_id", "paid", F.struct(F.col("view_r").alias("link")).alias("stop")
    )
    ordered = sequence_within_keys(stops, [*CAMPAIGN, "participant_id"], ["created", "view_id"], ["stop"])

    def event(kind, target=F.lit(None).cast("string")):
        return F.struct(kind.alias("kind"), F.col("stop.link").alias("link"), target.alias("target"))

    begins = F.when(F.col("prev_stop").isNull(), event(F.lit("start")))
    leaves = F.when(F.col("next_stop").isNull(), event(F.when(F.col("paid"), "paid").otherwise("lost"))).when(
        F.col("next_stop") != F.col("stop"), event(F.lit("move"), F.col("next_stop.link"))
    )
    events = ordered.select(*CAMPAIGN, F.explode(F.array_compact(F.array(begins, leaves))).alias("event"))
    return events.groupBy(*CAMPAIGN, "event").agg(F.count(F.lit(1)).alias("n")).select(*CAMPAIGN, "event.*", "n")


def removal_effects(moves: pd.DataFrame) -> pd.DataFrame:
    """The removal effect and credit of each link, from one campaign's moves.

    Payers are lost with a link as far as their walks pass it, so the effect is
    the chance of ever reaching the link, times that of paying from there,
    over the chance of paying at all.
    """
    kind, n = moves["kind"], moves["n"].to_numpy(float)
    moving = (kind == "move").to_numpy()
    numbers, links = pd.factorize(pd.concat([moves["link"], moves["target"][moving]]), use_na_sentinel=False)
    at, to, size = numbers[: len(moves)], numbers[len(moves) :], len(links)
    start, pays = (np.bincount(at[kind == k], n[kind == k], size) for k in ("start", "paid"))
    if not pays.any():
        return pd.DataFrame(columns=["tenant", "campaign_id", "link", "removal_effect", "credit"])
    leaves = np.bincount(at[kind != "start"], n[kind != "start"], size)
    chance = np.zeros((size, size))
    chance[at[moving], to] = n[moving] / leaves[at[moving]]
    visits = np.linalg.inv(np.eye(size) - chance)
    leads_to_pay = pays > 0
    while (further := leads_to_pay | (chance[:, leads_to_pay] > 0).any(axis=1)).sum() > leads_to_pay.sum():
        leads_to_pay = further
    paying = np.where(leads_to_pay, visits @ (pays / leaves), 0.0)
    begin = start / start.sum()
    effect = np.clip(begin @ visits / visits.diagonal() * paying / (begin @ paying), 0.0, 1.0)
    return pd.DataFrame(
        {
            "tenant": moves["tenant"].iloc[0],
            "campaign_id": moves["campaign_id"].iloc[0],
            "link": [None if pd.isna(link) else link for link in links],
            "removal_effect": effect,
            "credit": pays.sum() * effect / effect.sum(),
        }
    )


def link_removal_effect(views: DataFrame, participants: DataFrame) -> DataFrame:
    """What share of a campaign's payers would be lost without each link, and
    the payers credited to it in that proportion.

    People's paths are taken as walks from link to link in which each next
    stop depends on the current link alone.  Campaigns nobody paid in are left
    out.  Views are counted into moves first, so a task gets one row per pair of
    links of a campaign, however many views there are, and needs 8 bytes for
    each possible pair.
    """
    share_package(views.sparkSession)
    moves = link_moves(views, participants)
    schema = "tenant string, campaign_id bigint, link string, removal_effect double, credit double"
    return moves.groupBy(*CAMPAIGN).applyInPandas(removal_effects, schema)


def step_sequences(views: DataFrame, steps: DataFrame, participants: DataFrame) -> DataFrame:
    """The different step sequences of a tenant's views (``tenant, rest``), with
    the number of views that took them and of those whose person paid."""
    taken = steps.where(F.col("step").isNotNull() & F.col("done_at").isNotNull()).distinct()
    in_order = F.array_sort(F.collect_list(F.struct("done_at", "step_id", "step")))
    sequences = taken.groupBy("tenant", "view_id").agg(in_order["step"].alias("rest"))
    payers = participants.where("status = 'PAID'").select("tenant", F.col("id").alias("participant_id"), F.lit(1).alias("paid")).distinct()
    seen = distinct_views(views).select("tenant", "view_id", "participant_id").join(sequences, ["tenant", "view_id"])
    return seen.join(payers, ["tenant", "participant_id"], "left").groupBy("tenant", "rest").agg(
        F.count(F.lit(1)).alias("views"), F.count("paid").alias("paid_views")
    )


def frequent_view_paths(views: DataFrame, steps: DataFrame, participants: DataFrame, least: int = 10, percent: int = 1) -> DataFrame:
    """Paths of two or more steps that at least ``least`` views and ``percent`` of
    a tenant's views with a step contain, and how many of these views paid.

    A view contains a path if it took the path's steps in that order, with or
    without others between.  Paths grow by one step a turn: each sequence is cut
    behind the first place where the path is complete, equal remainders are
    counted together, and only paths that are frequent grow further, since a
    longer path never has more views.  The steps of one view are held together
    in one row.
    """
    sequences = step_sequences(views, steps, participants).transform(materialize)
    needed = sequences.groupBy("tenant").agg(F.greatest(F.lit(least), F.ceil(F.sum("views") * percent / F.lit(100))).alias("needed"))
    # One row per tenant.
    needed = needed.transform(materialize)
    open_paths = sequences.withColumn("path", F.array().cast("array<string>"))
    found = []
    while True:
        step = open_paths.select("*", F.explode(F.array_distinct("rest")).alias("step"))
        behind = F.expr("slice(rest, cast(array_position(rest, step) as int) + 1, size(rest))")
        longer = step.select("tenant", F.array_append("path", F.col("step")).alias("path"), behind.alias("rest"), "views", "paid_views")
        longer = longer.groupBy("tenant", "path", "rest").agg(F.sum("views").alias("views"), F.sum("paid_views").alias("paid_views"))
        longer = longer.transform(materialize)
        counted = longer.groupBy("tenant", "path").agg(F.sum("views").alias("views"), F.sum("paid_views").alias("paid_views"))
        frequent = counted.join(needed, "tenant").where("views >= needed").drop("needed").transform(materialize)
        found.append(frequent)
        if frequent.isEmpty():
            break
        open_paths = longer.where(F.size("rest") > 0).join(frequent, ["tenant", "path"], "left_semi")
    paths = reduce(DataFrame.union, found).where(F.size("path") > 1)
    return paths.select("tenant", F.array_join("path", " > ").alias("path"), "views", "paid_views")
