-- Money per view against money per payer, per campaign-day.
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
paying AS (SELECT * FROM j WHERE campaign_id IS NOT NULL AND status = 'PAID' AND amount IS NOT NULL),
per_payer AS (
    SELECT tenant, report_day, campaign_id, sum(amount) AS money_per_payer, count(*) AS payers
    FROM (SELECT DISTINCT tenant, report_day, campaign_id, pid, amount FROM paying) GROUP BY ALL
)
SELECT a.tenant, a.report_day, a.campaign_id, CAST(sum(a.amount) AS DECIMAL(22,2)) AS money_per_view,
    CAST(any_value(b.money_per_payer) AS DECIMAL(22,2)) AS money_per_payer, CAST(count(*) - any_value(b.payers) AS BIGINT) AS extra_views
FROM paying a JOIN per_payer b ON b.tenant = a.tenant AND b.report_day = a.report_day AND b.campaign_id = a.campaign_id
GROUP BY a.tenant, a.report_day, a.campaign_id
