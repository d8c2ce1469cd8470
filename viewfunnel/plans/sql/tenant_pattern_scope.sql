-- Tenants of views and participants whose name is LIKE 'db_practice_%'.
SELECT DISTINCT tenant FROM (SELECT tenant FROM campaign_view UNION ALL SELECT tenant FROM participant)
WHERE tenant LIKE 'db_practice_%'
