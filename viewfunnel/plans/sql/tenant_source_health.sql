-- Per tenant and source table: rows as delivered, distinct rows, distinct
-- rows without their own id, distinct views whose participant is missing
-- from the tenant (views only), and the newest event time.  Every tenant
-- found in any table gets a row for every table.
WITH tenants AS (
    SELECT tenant FROM campaign_view
    UNION SELECT tenant FROM participant
    UNION SELECT tenant FROM participant_update
),
sources AS (
    SELECT * FROM (VALUES ('campaign_view'), ('participant'), ('participant_update')) s(source)
),
v AS (SELECT DISTINCT * FROM campaign_view),
p AS (SELECT DISTINCT * FROM participant),
u AS (SELECT DISTINCT * FROM participant_update),
delivered AS (
    SELECT 'campaign_view' AS source, tenant, count(*) AS raw_rows FROM campaign_view GROUP BY tenant
    UNION ALL SELECT 'participant', tenant, count(*) FROM participant GROUP BY tenant
    UNION ALL SELECT 'participant_update', tenant, count(*) FROM participant_update GROUP BY tenant
),
kept AS (
    SELECT 'campaign_view' AS source, tenant,
        count(*) AS distinct_rows,
        count(*) FILTER (WHERE view_id IS NULL) AS null_key_rows,
        count(*) FILTER (WHERE participant_id IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM participant q WHERE q.tenant = v.tenant AND q.id = v.participant_id)) AS dangling_rows,
        max(created) AS newest_at
    FROM v GROUP BY tenant
    UNION ALL
    SELECT 'participant', tenant, count(*), count(*) FILTER (WHERE id IS NULL), NULL, max(created)
    FROM p GROUP BY tenant
    UNION ALL
    SELECT 'participant_update', tenant, count(*), count(*) FILTER (WHERE change_id IS NULL), NULL, max(changed_at)
    FROM u GROUP BY tenant
)
SELECT t.tenant, s.source,
    coalesce(d.raw_rows, 0) AS raw_rows,
    coalesce(k.distinct_rows, 0) AS distinct_rows,
    coalesce(k.null_key_rows, 0) AS null_key_rows,
    CASE WHEN s.source = 'campaign_view' THEN coalesce(k.dangling_rows, 0) END AS dangling_rows,
    k.newest_at
FROM tenants t
CROSS JOIN sources s
LEFT JOIN delivered d ON d.source = s.source AND d.tenant IS NOT DISTINCT FROM t.tenant
LEFT JOIN kept k ON k.source = s.source AND k.tenant IS NOT DISTINCT FROM t.tenant
