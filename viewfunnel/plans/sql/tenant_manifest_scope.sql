-- Tenants of the newest upload whose body is a JSON array of strings.
WITH manifest_rows AS (
    SELECT list_id, listed_at, body FROM tenant_list
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(CAST(json_extract(body, '$[*]') AS JSON[]), lambda x: json_type(x) = 'VARCHAR')), true)
),
in_force AS (
    SELECT * FROM manifest_rows ORDER BY listed_at DESC, list_id DESC LIMIT 1
),
manifest AS (
    SELECT DISTINCT unnest(CAST(json_extract_string(body, '$[*]') AS VARCHAR[])) AS tenant, list_id FROM in_force
),
pattern AS (
    SELECT DISTINCT tenant FROM (SELECT tenant FROM campaign_view UNION ALL SELECT tenant FROM participant)
    WHERE tenant LIKE 'db_practice_%'
),
scope AS (
    SELECT tenant FROM manifest
    UNION ALL
    SELECT tenant FROM pattern WHERE NOT EXISTS (SELECT 1 FROM manifest)
)
SELECT tenant, list_id FROM manifest
