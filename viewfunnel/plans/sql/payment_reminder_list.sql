-- Phones with a failed payment and no successful one, and their latest view.
WITH events AS (
    SELECT DISTINCT tenant, id, 0 AS src, NULL::TIMESTAMP AS changed_at, NULL::BIGINT AS change_id, 'snapshot' AS op, telephone, status
    FROM participant
    UNION ALL
    SELECT DISTINCT tenant, id, 1, changed_at, change_id, op, telephone, status FROM participant_update
), people AS (
    SELECT tenant, id, status, regexp_replace(regexp_replace(telephone, '[^0-9+]', '', 'g'), '^\+46', '0') AS phone
    FROM (SELECT *, row_number() OVER (PARTITION BY tenant, id ORDER BY src DESC, changed_at DESC, change_id DESC) AS n FROM events)
    WHERE n = 1 AND op <> 'delete' AND regexp_matches(telephone, '[0-9]')
), failed AS (
    SELECT * FROM people f WHERE status IN ('ERROR', 'DECLINED')
      AND NOT EXISTS (SELECT 1 FROM people p WHERE p.tenant = f.tenant AND p.phone = f.phone AND p.status = 'PAID')
), ranked AS (
    SELECT f.tenant, f.phone, f.id, v.participant_id, v.campaign_id, v.view_r, v.created,
           row_number() OVER (PARTITION BY f.tenant, f.phone ORDER BY v.created DESC NULLS LAST, v.view_id DESC NULLS LAST, f.id) AS n
    FROM failed f LEFT JOIN campaign_view v ON v.tenant = f.tenant AND v.participant_id = f.id AND v.created IS NOT NULL
)
SELECT tenant, phone, id AS participant_id, campaign_id, view_r AS link, created AS last_view FROM ranked WHERE n = 1
