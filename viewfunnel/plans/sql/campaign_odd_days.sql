-- Days on which a campaign's views, leads or payers were far from the weekday's median.
WITH links AS (
    SELECT v.tenant, campaign_id, CAST(v.created AS DATE) AS report_day, view_r, count(DISTINCT view_id) AS views,
        count(DISTINCT id) FILTER (telephone IS NOT NULL OR name IS NOT NULL OR email IS NOT NULL) AS leads,
        count(DISTINCT id) FILTER (status = 'PAID') AS paid_leads
    FROM (SELECT DISTINCT * FROM campaign_view) v LEFT JOIN participant p ON p.tenant = v.tenant AND p.id = v.participant_id
    WHERE campaign_id IS NOT NULL AND v.created IS NOT NULL AND strftime(v.created, '%H:%M:%S') < '23:59:59'
    GROUP BY ALL
), totals AS (
    SELECT tenant, campaign_id, report_day, sum(views) AS views, sum(leads) AS leads, sum(paid_leads) AS paid_leads FROM links GROUP BY ALL
), judged AS (
    SELECT * FROM (SELECT tenant, campaign_id, min(report_day) AS first FROM totals GROUP BY ALL)
    JOIN (SELECT DISTINCT tenant, report_day FROM totals) USING (tenant) WHERE report_day >= first
), filled AS (
    SELECT tenant, campaign_id, report_day, unnest(['views', 'leads', 'paid_leads']) AS measure,
        CAST(coalesce(unnest([views, leads, paid_leads]), 0) AS BIGINT) AS value
    FROM judged LEFT JOIN totals USING (tenant, campaign_id, report_day)
), expected AS (
    SELECT *, median(value) OVER (PARTITION BY tenant, campaign_id, measure, dayofweek(report_day)) AS expected FROM filled
), spread AS (
    SELECT *, greatest(median(abs(value - expected)) OVER (PARTITION BY tenant, campaign_id, measure), 1) AS spread FROM expected
)
SELECT tenant, campaign_id, report_day, measure, value, expected, spread FROM spread WHERE abs(value - expected) > 5 * spread
