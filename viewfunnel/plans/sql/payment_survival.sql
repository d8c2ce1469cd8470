-- Kaplan-Meier estimate of paying within so many days of first seeing a campaign.
WITH events AS (
    SELECT tenant, id, NULL AS changed_at, 0 AS change_id, 'snapshot' AS op, status FROM participant
    UNION ALL
    SELECT tenant, id, changed_at, change_id, op, status FROM participant_update
), people AS (
    SELECT tenant, id, min(changed_at) FILTER (status = 'PAID' AND op <> 'delete') AS paid_at,
        arg_max(op, (changed_at, change_id)) FILTER (changed_at IS NOT NULL) AS last_op, max(changed_at) AS last_at
    FROM events GROUP BY ALL
    HAVING bool_or(op <> 'delete') AND NOT coalesce(bool_or(op = 'snapshot' AND status = 'PAID'), false)
), timed AS (
    SELECT v.tenant, campaign_id, min(v.created) AS start, paid_at IS NOT NULL AS paid,
        coalesce(paid_at, CASE WHEN last_op = 'delete' THEN last_at ELSE (SELECT max(changed_at) FROM participant_update) END) AS ended
    FROM campaign_view v JOIN people p ON p.tenant = v.tenant AND p.id = v.participant_id
    WHERE v.created IS NOT NULL AND campaign_id IS NOT NULL
    GROUP BY v.tenant, campaign_id, id, paid_at, last_op, last_at
), counted AS (
    SELECT tenant, campaign_id, CAST(floor(epoch(ended - start) / 86400) AS INTEGER) AS days, count(*) AS n, count(*) FILTER (paid) AS payers
    FROM timed WHERE ended >= start GROUP BY ALL
), risk AS (
    SELECT *, sum(n) OVER (PARTITION BY tenant, campaign_id ORDER BY days DESC) AS at_risk FROM counted
)
SELECT tenant, campaign_id, days, CAST(at_risk AS BIGINT) AS at_risk, payers,
    1 - product(1 - payers / at_risk) OVER (PARTITION BY tenant, campaign_id ORDER BY days) AS share_paid
FROM risk WHERE payers > 0
