"""Batch jobs of the campaign report over a folder of exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewfunnel.functions import formatting as fmt
from viewfunnel.functions import segments
from viewfunnel.functions.json_parts import json_parts
from viewfunnel.operators import analysis, erasure, joins, metrics, paths, periods, published, report, supporters, totals, windows
from viewfunnel.operators import participants as people
from viewfunnel.plans import refresh
from viewfunnel.session import materialize, work_path
from viewfunnel.sinks.tables import read_report, write_report_table, write_table
from viewfunnel.sources import tenants
from viewfunnel.sources.tables import distinct_participants, distinct_views, read_table

REPORT_DAY = "2025-02-01"
TRAILING_AS_OF = "2025-02-10 12:00:00"
# The close of the report day: participants as the daily run found them.
REPORT_AS_OF = "2025-02-02 00:00:00"


def run_time() -> dt.datetime:
    """The run's clock, read once and injected into every row it stamps."""
    return dt.datetime.now().replace(microsecond=0)


def _views(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "campaign_view")


def _participants(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "participant")


def _all_days(spark: SparkSession, root: str) -> DataFrame:
    return windows.with_report_day(_views(spark, root))


def link_metric_job(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return metrics.link_metric(_all_days(spark, root), _participants(spark, root), name)

    job.__name__ = f"link_{name}"
    job.__doc__ = f"Per link group and day over all days: ``{name}`` and ``created_date``."
    return job


def link_views(spark: SparkSession, root: str) -> DataFrame:
    """Views per link group and day, with the group's first-seen time."""
    return metrics.link_views(_all_days(spark, root), _participants(spark, root))


link_leads = link_metric_job("leads")
link_paid_leads = link_metric_job("paid_leads")
link_unique_leads = link_metric_job("unique_leads")
link_recurring_leads = link_metric_job("recuring_leads")
link_sms_parts = link_metric_job("sms_parts")
link_giftcards_sent = link_metric_job("giftcards_sent")
link_money_received = link_metric_job("money_received")
link_engagement_time = link_metric_job("engagement_seconds")
link_abandoned_transactions = link_metric_job("abandoned_transactions")
link_games_finished = link_metric_job("games_finished")


def merge_link_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Every metric of every link group and day in one wide row."""
    return metrics.merge_link_metrics(_all_days(spark, root), _participants(spark, root))


def _merged_once(spark: SparkSession, root: str) -> DataFrame:
    """The merged link groups, materialised because several branches read them."""
    return materialize(merge_link_metrics(spark, root))


def campaign_link_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-empty links and earliest date per campaign-day."""
    return totals.campaign_link_summary(merge_link_metrics(spark, root))


def campaign_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each campaign-day's total row, unformatted."""
    return totals.campaign_totals(merge_link_metrics(spark, root))


def link_labels(spark: SparkSession, root: str) -> DataFrame:
    """Merge key and total label of every link group."""
    return totals.link_labels(_merged_once(spark, root))


def links_with_totals(spark: SparkSession, root: str) -> DataFrame:
    """Link rows and total rows of all days, unformatted."""
    return totals.links_with_totals(_merged_once(spark, root)).drop(
        "engagement_seconds", "engagement_total_seconds"
    )


def valid_report_rows(spark: SparkSession, root: str) -> DataFrame:
    """Link groups that may appear as report link rows, with their views."""
    views = distinct_views(_all_days(spark, root))
    groups = views.groupBy("tenant", "report_day", "campaign_id", views.view_r.alias("link")).count()
    return totals.valid_link_rows(groups).withColumnRenamed("count", "views")


def conversion_rate(spark: SparkSession, root: str) -> DataFrame:
    """Leads per view of each link group as a percentage text."""
    m = merge_link_metrics(spark, root)
    return m.select(*metrics.GROUP, fmt.percent_text(F.col("leads"), F.col("views"), "0%").alias("conversion_rate"))


def abandonment_rate(spark: SparkSession, root: str) -> DataFrame:
    """Abandoned transactions per view of each link group, as text."""
    m = merge_link_metrics(spark, root)
    return m.select(
        *metrics.GROUP,
        fmt.percent_text(F.col("abandoned_transactions"), F.col("views"), "0.00%").alias("answers_percentage"),
    )


def average_payment(spark: SparkSession, root: str) -> DataFrame:
    """Money received and money per distinct payer of each link group."""
    m = merge_link_metrics(spark, root)
    return m.select(
        *metrics.GROUP,
        fmt.money_text(F.col("money_received")).alias("money_received"),
        fmt.average_payment_text(F.col("money_received"), F.col("paid_leads")).alias("avarage_payment"),
    )


def engagement_duration(spark: SparkSession, root: str) -> DataFrame:
    """Each link group's mean engagement as a clock-style duration."""
    m = merge_link_metrics(spark, root)
    return m.select(*metrics.GROUP, fmt.engagement_text(F.col("engagement_seconds")).alias("engagement_time"))


def campaign_report(spark: SparkSession, root: str, day=REPORT_DAY, run_ts=None) -> DataFrame:
    """One day's dashboard report for every tenant (the flagship job)."""
    return report.campaign_report(_views(spark, root), _participants(spark, root), day, run_ts or run_time())


def trailing_day_report(spark: SparkSession, root: str, as_of=TRAILING_AS_OF, run_ts=None) -> DataFrame:
    """The report over the 24 hours before ``as_of``."""
    return report.trailing_day_report(_views(spark, root), _participants(spark, root), as_of, run_ts or run_time())


def report_as_of(spark: SparkSession, root: str, day=REPORT_DAY, as_of=REPORT_AS_OF, run_ts=None) -> DataFrame:
    """One day's report from participants as they were at ``as_of``.

    Compared with the published rows of the day, it tells whether a change
    in a published day comes from participants that changed since.
    """
    then = people.participants_as_of(_participants(spark, root), _changes(spark, root), as_of)
    return report.campaign_report(_views(spark, root), then, day, run_ts or run_time())


def report_order(spark: SparkSession, root: str) -> DataFrame:
    """Positions of all report rows of all days in report order."""
    return report.report_order(totals.links_with_totals(_merged_once(spark, root)))


def day_window(spark: SparkSession, root: str, day=REPORT_DAY) -> DataFrame:
    """Distinct views of one report day."""
    return distinct_views(windows.day_window(_views(spark, root), day))


def trailing_window(spark: SparkSession, root: str, as_of=TRAILING_AS_OF) -> DataFrame:
    """Distinct views of the 24 hours before ``as_of``, no upper bound."""
    return distinct_views(windows.trailing_window(_views(spark, root), as_of))


def views_with_participants(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct view with its participant's columns, if any."""
    return joins.views_with_participants(_views(spark, root), _participants(spark, root))


def identified_views(spark: SparkSession, root: str) -> DataFrame:
    """Distinct views whose participant exists in the same tenant."""
    return joins.identified_views(_views(spark, root), _participants(spark, root))


def participant_segments(spark: SparkSession, root: str) -> DataFrame:
    """The ten report flags of every distinct participant."""
    return segments.participant_segments(distinct_participants(_participants(spark, root)))


def sms_parts_from_json(spark: SparkSession, root: str) -> DataFrame:
    """The JSON SMS count of every distinct participant."""
    p = distinct_participants(_participants(spark, root))
    return p.select("tenant", "id", "report_download_email", json_parts(F.col("report_download_email")).alias("json_parts"))


def link_views_folded(spark: SparkSession, root: str) -> DataFrame:
    """Views and leads per link group with folded link spellings."""
    return analysis.link_views_folded(_all_days(spark, root), _participants(spark, root))


def link_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Raw links that differ from another only by case, accents or form."""
    return analysis.link_spelling_variants(_views(spark, root))


def tenant_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Campaign totals summed per tenant and day."""
    return analysis.tenant_daily_totals(campaign_totals(spark, root))


def campaign_period_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Each campaign over all days with people and payments counted once."""
    return analysis.campaign_period_funnel(_all_days(spark, root), _participants(spark, root))


def repeat_view_inflation(spark: SparkSession, root: str) -> DataFrame:
    """Money per view against money per payer, per campaign-day."""
    return analysis.repeat_view_inflation(_all_days(spark, root), _participants(spark, root))


def link_leads_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct leads per link group and day."""
    return analysis.link_leads_approx(_all_days(spark, root), _participants(spark, root))


def campaign_unique_phones_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct payer phones per campaign over all days."""
    return analysis.campaign_unique_phones_approx(_all_days(spark, root), _participants(spark, root))


def dangling_participant_views(spark: SparkSession, root: str) -> DataFrame:
    """Views pointing to missing participants, per campaign."""
    return analysis.dangling_participant_views(
        _views(spark, root), _participants(spark, root), read_table(spark, root, "participant_update")
    )


def touched_report_days(spark: SparkSession, root: str) -> DataFrame:
    """Tenant days with views of participants the change feed touched."""
    return analysis.touched_report_days(_all_days(spark, root), read_table(spark, root, "participant_update"))


def view_ingest_validation(spark: SparkSession, root: str) -> DataFrame:
    """Raw views labelled accepted or quarantined; both sets are written.

    The accepted and quarantined tables go to new folders under the
    session's checkpoint folder; the labelled rows are returned.
    """
    labelled = analysis.view_ingest_validation(_views(spark, root)).transform(materialize)
    out = work_path(spark, "view_ingest")
    write_table(labelled.where("accepted").drop("accepted", "reason"), f"{out}/accepted")
    write_table(labelled.where("NOT accepted"), f"{out}/quarantined")
    return labelled


def conversion_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Each participant's estimated chance of paying, from behaviour."""
    scored, _auc = analysis.conversion_propensity(_all_days(spark, root), _participants(spark, root))
    return scored.select("tenant", "id", "propensity")


def segment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Participants per tenant in each report segment."""
    return people.segment_counts(_participants(spark, root))


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "participant_update")


def participant_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The current participant table, written and read back."""
    current = people.participant_upsert(_participants(spark, root), _changes(spark, root))
    return write_table(current, work_path(spark, "participant_current"), ["tenant"])


def participant_history(spark: SparkSession, root: str) -> DataFrame:
    """Every participant version with its validity, written and read back."""
    history = people.participant_history(_participants(spark, root), _changes(spark, root))
    return write_table(history, work_path(spark, "participant_history"), ["tenant"])


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Status moves between consecutive participant versions."""
    history = people.participant_history(_participants(spark, root), _changes(spark, root))
    return people.status_transitions(history)


def supporter_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Participants of a tenant linked through shared phones or emails."""
    return people.supporter_identity_clusters(_participants(spark, root))


def report_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Published keys written more than once."""
    return published.report_duplicate_keys(read_table(spark, root, "dashboard_report"))


def published_report_numbers(spark: SparkSession, root: str) -> DataFrame:
    """The published report's text columns as numbers."""
    return published.published_report_numbers(read_table(spark, root, "dashboard_report"))


def report_drift(spark: SparkSession, root: str, day=REPORT_DAY) -> DataFrame:
    """A fresh day report compared with the published rows of that day."""
    new = campaign_report(spark, root, day)
    old = read_table(spark, root, "dashboard_report").where(F.col("report_day") == windows.day_literal(day))
    return published.report_drift(new, old)


def report_backfill(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Rebuild the report of every day into a day-partitioned table.

    The table goes to a new folder under the session's checkpoint folder;
    a rerun into the same folder replaces it.  Returns it read back.
    """
    rows = report.backfill_report(_views(spark, root), _participants(spark, root), run_ts or run_time())
    path = work_path(spark, "report_backfill")
    write_report_table(rows, path)
    return read_report(spark, path)


def trailing_day_report_table(spark: SparkSession, root: str, as_of=TRAILING_AS_OF, run_ts=None) -> DataFrame:
    """The trailing 24-hour report, written to its own table and read back."""
    rows = trailing_day_report(spark, root, as_of, run_ts)
    path = work_path(spark, "trailing_day_report")
    write_report_table(rows, path)
    return read_report(spark, path)


def tenant_manifest_scope(spark: SparkSession, root: str) -> DataFrame:
    """Tenants listed by the manifest in force."""
    return tenants.tenant_manifest_scope(read_table(spark, root, "tenant_list"))


def tenant_pattern_scope(spark: SparkSession, root: str, pattern=tenants.DEFAULT_PATTERN) -> DataFrame:
    """Tenants of the views and participants whose name matches ``pattern``."""
    return tenants.tenant_pattern_scope(_views(spark, root), _participants(spark, root), pattern=pattern)


def run_scope(spark: SparkSession, root: str) -> DataFrame:
    return tenants.run_scope(read_table(spark, root, "tenant_list"), _views(spark, root), _participants(spark, root))


def tenant_table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Distinct views of every tenant in the run's scope."""
    scoped = tenants.scoped(_views(spark, root), run_scope(spark, root))
    return distinct_views(scoped).select(*joins.VIEW_COLUMNS)


def multi_tenant_report(spark: SparkSession, root: str, day=REPORT_DAY) -> DataFrame:
    """Per scoped tenant: ``ok`` or ``missing`` and its report rows for the day."""
    return refresh.tenant_status(
        run_scope(spark, root), _views(spark, root), _participants(spark, root), day, run_time()
    )


def campaign_day_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each campaign's daily totals with 7-day running sums."""
    return analysis.campaign_day_trend(campaign_totals(spark, root))


def link_first_touch(spark: SparkSession, root: str) -> DataFrame:
    """Paying participants and their money, by the link of their first view."""
    return analysis.link_first_touch(_views(spark, root), _participants(spark, root))


def tenant_source_health(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and source table: row counts, missing keys, newest time."""
    return analysis.tenant_source_health(
        read_table(spark, root, "campaign_view"), _participants(spark, root), read_table(spark, root, "participant_update")
    )


def campaign_report_folded(spark: SparkSession, root: str, day=REPORT_DAY, run_ts=None) -> DataFrame:
    """One day's report, ignoring case and accents."""
    return report.campaign_report_folded(_views(spark, root), _participants(spark, root), day, run_ts or run_time())


def supporter_retention(spark: SparkSession, root: str) -> DataFrame:
    """Participants by the week they were first seen and the weeks they return."""
    return supporters.supporter_retention(_views(spark, root), _participants(spark, root))


def payment_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """Median time and views between first seeing a campaign and paying."""
    return supporters.payment_lead_time(_views(spark, root), _participants(spark, root), _changes(spark, root))


def payment_reminder_list(spark: SparkSession, root: str) -> DataFrame:
    """Phone numbers to remind of a failed payment, with the link last seen."""
    return supporters.payment_reminder_list(_views(spark, root), _participants(spark, root), _changes(spark, root))


def recurring_supporter_movement(spark: SparkSession, root: str) -> DataFrame:
    """Recurring supporters per tenant and day: joined, lost and remaining."""
    return supporters.recurring_supporter_movement(_participants(spark, root), _changes(spark, root))


def view_step_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How far the visitors of each campaign link get towards the checkout."""
    return supporters.view_step_funnel(_views(spark, root), read_table(spark, root, "view_step"))


def payment_survival(spark: SparkSession, root: str) -> DataFrame:
    """Share of each campaign's visitors who have paid after so many days."""
    return supporters.payment_survival(_views(spark, root), _participants(spark, root), _changes(spark, root))


def report_as_published(spark: SparkSession, root: str) -> DataFrame:
    """Whether participants or report rules changed since a row was published."""
    return published.report_as_published(
        _views(spark, root), _participants(spark, root), _changes(spark, root), read_table(spark, root, "dashboard_report")
    )


def erase_deleted_participants(spark: SparkSession, root: str) -> DataFrame:
    """Write the views, participants and changes without deleted people.

    The clean tables go to a new folder under the session's checkpoint folder,
    under their own names; what changed in each is returned.
    """
    folder = work_path(spark, "erased")
    return erasure.erase_deleted_participants(_views(spark, root), _participants(spark, root), _changes(spark, root), folder)


def period_unique_leads(spark: SparkSession, root: str) -> DataFrame:
    """Different leads and payers per campaign over a day, a week and four weeks.

    The daily table that any period follows from is written first.
    """
    people = periods.daily_people(_all_days(spark, root), _participants(spark, root))
    return periods.period_unique_leads(write_table(people, work_path(spark, "daily_people")))


def campaign_odd_days(spark: SparkSession, root: str) -> DataFrame:
    """Days with unusually many or few views, leads or payers of a campaign."""
    return periods.campaign_odd_days(campaign_totals(spark, root).transform(materialize))


def supporter_master(spark: SparkSession, root: str) -> DataFrame:
    """One record per supporter, merged from their participant entries.

    Besides the supporters, a table that names every current participant's
    supporter is written, to a new folder under the session's checkpoint folder.
    """
    current = people.participant_upsert(_participants(spark, root), _changes(spark, root)).transform(materialize)
    known = supporters.supporters_of_participants(current).transform(materialize)
    out = work_path(spark, "supporters")
    write_table(known.select("tenant", "id", "supporter_id"), f"{out}/participants")
    return write_table(supporters.supporter_master(known), f"{out}/supporters")


def conversion_rate_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Each campaign link's conversion rate with a 95% interval."""
    return analysis.conversion_rate_intervals(_views(spark, root), _participants(spark, root))


def link_removal_effect(spark: SparkSession, root: str) -> DataFrame:
    """What share of a campaign's payers would be lost without each link."""
    return paths.link_removal_effect(_views(spark, root), _participants(spark, root))


def frequent_view_paths(spark: SparkSession, root: str) -> DataFrame:
    """Step sequences that many views share, and how many of these paid."""
    return paths.frequent_view_paths(_views(spark, root), read_table(spark, root, "view_step"), _participants(spark, root))
