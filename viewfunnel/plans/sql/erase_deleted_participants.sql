-- What erasing deleted people changes in each stored table.
WITH erased AS (
    SELECT tenant, id FROM participant_update
    GROUP BY ALL HAVING arg_max(op, (changed_at, change_id)) = 'delete'
), tables AS (
    SELECT 'participant' AS table_name, tenant, id, true AS goes, false AS holds FROM participant
    UNION ALL
    SELECT 'participant_update', tenant, id, false,
        coalesce(created, name, email, telephone, status, custom_text4, report_download_email, sms_parts, coupon_send, amount, time_spent, points_scored) IS NOT NULL
    FROM (SELECT tenant, id, CAST(COLUMNS(* EXCLUDE (change_id, tenant, id, op, changed_at)) AS VARCHAR) FROM participant_update)
    UNION ALL
    SELECT 'campaign_view', tenant, participant_id, false, true FROM campaign_view
)
SELECT table_name, t.tenant, count(*) AS rows_before,
    count(*) FILTER (NOT (goes AND e.id IS NOT NULL)) AS rows_after,
    count(*) FILTER (holds AND e.id IS NOT NULL) AS rows_cleared
FROM tables t LEFT JOIN erased e ON t.tenant = e.tenant AND t.id = e.id
GROUP BY ALL
