-- Different leads and payers of each campaign over the days up to each day with a view.
WITH seen AS (
    SELECT DISTINCT v.tenant, campaign_id, CAST(v.created AS DATE) AS day, p.id, status = 'PAID' AS paid, telephone,
        telephone IS NOT NULL OR name IS NOT NULL OR email IS NOT NULL AS lead
    FROM campaign_view v LEFT JOIN participant p ON p.tenant = v.tenant AND p.id = v.participant_id
    WHERE campaign_id IS NOT NULL AND v.created IS NOT NULL AND strftime(v.created, '%H:%M:%S') < '23:59:59'
), asked AS (
    SELECT DISTINCT tenant, campaign_id, day AS report_day, unnest([1, 7, 28]) AS days FROM seen
)
SELECT a.tenant, a.campaign_id, report_day, days, count(DISTINCT id) FILTER (lead) AS leads,
    count(DISTINCT id) FILTER (paid) AS paid_leads, count(DISTINCT telephone) FILTER (paid) AS unique_leads
FROM asked a JOIN seen s ON s.tenant = a.tenant AND s.campaign_id = a.campaign_id AND day <= report_day AND day > report_day - days
GROUP BY ALL
