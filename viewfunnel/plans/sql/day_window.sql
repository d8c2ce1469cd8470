-- Distinct views of 2025-02-01, the window ending one second before midnight.
SELECT DISTINCT view_id, tenant, campaign_id, view_r, participant_id, created, DATE '2025-02-01' AS report_day
FROM campaign_view
WHERE created >= TIMESTAMP '2025-02-01 00:00:00' AND created < TIMESTAMP '2025-02-01 23:59:59'
