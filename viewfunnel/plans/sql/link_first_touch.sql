-- Paying participants and their money, by the campaign link of their first view.
WITH v AS (
    SELECT DISTINCT view_id, tenant, campaign_id, view_r, participant_id, created
    FROM campaign_view WHERE created IS NOT NULL AND participant_id IS NOT NULL
),
first_view AS (
    SELECT tenant, participant_id, campaign_id, view_r
    FROM (SELECT *, row_number() OVER (PARTITION BY tenant, participant_id ORDER BY created, view_id) AS rn FROM v)
    WHERE rn = 1
),
payers AS (
    SELECT DISTINCT tenant, id, amount FROM participant WHERE status = 'PAID' AND amount IS NOT NULL
)
SELECT f.tenant, f.campaign_id, f.view_r AS link, count(*) AS payers, CAST(sum(p.amount) AS DECIMAL(22,2)) AS money
FROM first_view f JOIN payers p ON p.tenant = f.tenant AND p.id = f.participant_id
GROUP BY ALL
