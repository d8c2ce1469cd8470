-- Distinct views of the 24 hours before 2025-02-10 12:00:00, no upper bound.
SELECT DISTINCT view_id, tenant, campaign_id, view_r, participant_id, created, DATE '2025-02-10' AS report_day
FROM campaign_view
WHERE created >= TIMESTAMP '2025-02-10 12:00:00' - INTERVAL 1 DAY
