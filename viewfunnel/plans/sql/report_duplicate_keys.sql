-- Published keys written more than once.
SELECT tenant, report_day, campaign_id, link, count(*) AS copies, min(created) AS first_created, max(created) AS last_created
FROM dashboard_report GROUP BY ALL HAVING count(*) > 1
