-- Median seconds and views between first seeing a campaign and paying.
WITH payments AS (
    SELECT tenant, id, min(changed_at) AS paid_at FROM participant_update c
    WHERE status = 'PAID' AND op <> 'delete'
      AND NOT EXISTS (SELECT 1 FROM participant p WHERE p.tenant = c.tenant AND p.id = c.id AND p.status = 'PAID')
    GROUP BY ALL
), payers AS (
    SELECT v.tenant, campaign_id, id, paid_at, min(created) AS first_seen, count(*) AS n
    FROM (SELECT DISTINCT * FROM campaign_view) v JOIN payments p ON v.tenant = p.tenant AND v.participant_id = p.id
    WHERE created <= paid_at AND campaign_id IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, date_sub('second', first_seen, paid_at) AS seconds, count(*) OVER c AS payers FROM payers
    WINDOW c AS (PARTITION BY tenant, campaign_id)
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY tenant, campaign_id ORDER BY seconds) AS by_time,
           row_number() OVER (PARTITION BY tenant, campaign_id ORDER BY n) AS by_views
    FROM ranked
)
SELECT tenant, campaign_id, payers,
       max(seconds) FILTER (by_time = (payers + 1) // 2) AS median_seconds,
       max(n) FILTER (by_views = (payers + 1) // 2) AS median_views
FROM placed GROUP BY ALL
