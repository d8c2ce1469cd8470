-- Recurring supporters before and after each day of change, counted afresh
-- from every participant's last event by then.
WITH events AS (
    SELECT DISTINCT tenant, id, 0 AS src, NULL::TIMESTAMP AS changed_at, NULL::BIGINT AS change_id, 'snapshot' AS op, telephone, custom_text4
    FROM participant
    UNION ALL
    SELECT DISTINCT tenant, id, 1, changed_at, change_id, op, telephone, custom_text4 FROM participant_update
), lasting AS (
    SELECT *, coalesce(op <> 'delete' AND custom_text4 = 'ACTIVE' AND telephone IS NOT NULL, false) AS active,
           CAST(changed_at AS DATE) AS since,
           CAST(lead(changed_at) OVER (PARTITION BY tenant, id ORDER BY src, changed_at, change_id) AS DATE) AS until
    FROM events
), days AS (
    SELECT DISTINCT tenant, CAST(changed_at AS DATE) AS day FROM participant_update
), states AS (
    SELECT d.tenant, d.day, l.id,
           coalesce(bool_or(active) FILTER ((since IS NULL OR since < day) AND (until IS NULL OR until >= day)), false) AS opened,
           coalesce(bool_or(active) FILTER ((since IS NULL OR since <= day) AND (until IS NULL OR until > day)), false) AS closed,
           coalesce(bool_or(op = 'delete') FILTER ((since IS NULL OR since <= day) AND (until IS NULL OR until > day)), false) AS deleted
    FROM days d JOIN lasting l ON l.tenant = d.tenant
    GROUP BY ALL
)
SELECT tenant, day, count(*) FILTER (opened) AS opening, count(*) FILTER (closed AND NOT opened) AS joined,
       count(*) FILTER (opened AND NOT closed) AS lost, count(*) FILTER (opened AND NOT closed AND deleted) AS lost_deleted,
       count(*) FILTER (closed) AS closing
FROM states GROUP BY ALL
