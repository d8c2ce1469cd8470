-- Each campaign over all days with people and payments counted once.
WITH v AS (
    SELECT DISTINCT view_id, tenant, campaign_id, view_r, participant_id, created
    FROM campaign_view
    WHERE created IS NOT NULL
      AND hour(created) * 3600 + minute(created) * 60 + second(created) < 86399
),
p AS (
    SELECT DISTINCT * FROM participant
),
pj AS (
    SELECT p.*,
        coalesce((
            SELECT CASE
                WHEN e.type IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(e.value AS DOUBLE)
                WHEN e.type = 'VARCHAR' THEN TRY_CAST(nullif(regexp_extract(json_extract_string(e.value, '$'),
                    '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1), '') AS DOUBLE)
                ELSE 0 END
            FROM json_each(CASE WHEN json_valid(p.report_download_email)
                                 AND json_type(p.report_download_email) = 'OBJECT'
                                THEN p.report_download_email ELSE '{}' END) e
            WHERE e.key = 'parts'
            ORDER BY e.id DESC
            LIMIT 1), 0) AS json_parts
    FROM p
),
j AS (
    SELECT v.tenant, CAST(v.created AS DATE) AS report_day, v.campaign_id, v.view_r AS link,
           v.view_id, v.participant_id, v.created AS v_created,
           pj.id AS pid, pj.created AS p_created, pj.name, pj.email, pj.telephone, pj.status,
           pj.custom_text4, pj.report_download_email, pj.sms_parts, pj.coupon_send, pj.amount,
           pj.time_spent, pj.points_scored, pj.json_parts
    FROM v LEFT JOIN pj ON pj.tenant = v.tenant AND pj.id = v.participant_id
)
,
payers AS (
    SELECT tenant, campaign_id, sum(amount) AS money
    FROM (SELECT DISTINCT tenant, campaign_id, pid, amount FROM j
          WHERE campaign_id IS NOT NULL AND status = 'PAID' AND amount IS NOT NULL)
    GROUP BY ALL
),
funnel AS (
    SELECT tenant, campaign_id, min(report_day) AS first_day, max(report_day) AS last_day, count(*) AS views,
        count(DISTINCT pid) FILTER (WHERE telephone IS NOT NULL OR name IS NOT NULL OR email IS NOT NULL) AS leads,
        count(DISTINCT pid) FILTER (WHERE status = 'PAID') AS paid_leads,
        count(DISTINCT telephone) FILTER (WHERE status = 'PAID') AS unique_leads
    FROM j WHERE campaign_id IS NOT NULL GROUP BY ALL
)
SELECT f.*, CAST(coalesce(p.money, 0) AS DECIMAL(22,2)) AS money_received
FROM funnel f LEFT JOIN payers p ON p.tenant = f.tenant AND p.campaign_id = f.campaign_id
