-- Views pointing to participants missing from their tenant, per campaign.
WITH v AS (SELECT DISTINCT * FROM campaign_view),
d AS (
    SELECT v.* FROM v
    WHERE v.participant_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM participant p WHERE p.tenant = v.tenant AND p.id = v.participant_id)
)
SELECT tenant, campaign_id, count(*) AS dangling_views,
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM participant_update u
        WHERE u.op = 'insert' AND u.tenant = d.tenant AND u.id = d.participant_id)) AS resolved_by_insert,
    count(*) FILTER (WHERE participant_id < 0) AS negative_ids
FROM d GROUP BY ALL
