-- Abandoned transactions per view of every link group as text.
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
),
views_m AS (SELECT tenant, report_day, campaign_id, link, count(*) AS views, min(coalesce(p_created, v_created)) AS date FROM j GROUP BY ALL),
leads_m AS (SELECT tenant, report_day, campaign_id, link, count(DISTINCT pid) AS leads FROM j
    WHERE pid IS NOT NULL AND (telephone IS NOT NULL OR name IS NOT NULL OR email IS NOT NULL) GROUP BY ALL),
paid_m AS (SELECT tenant, report_day, campaign_id, link, count(DISTINCT pid) AS paid_leads FROM j WHERE status = 'PAID' GROUP BY ALL),
unique_m AS (SELECT tenant, report_day, campaign_id, link, count(DISTINCT telephone) AS unique_leads FROM j
    WHERE status = 'PAID' AND telephone IS NOT NULL GROUP BY ALL),
recurring_m AS (SELECT tenant, report_day, campaign_id, link, count(DISTINCT telephone) AS recuring_leads FROM j
    WHERE custom_text4 = 'ACTIVE' AND telephone IS NOT NULL GROUP BY ALL),
sms_m AS (SELECT tenant, report_day, campaign_id, link, sum(json_parts + coalesce(sms_parts, 0)) AS sms_parts FROM j
    WHERE pid IS NOT NULL AND (report_download_email IS NOT NULL OR sms_parts IS NOT NULL) GROUP BY ALL),
gift_m AS (SELECT tenant, report_day, campaign_id, link, count(*) AS giftcards_sent FROM j WHERE coupon_send = 1 GROUP BY ALL),
money_m AS (SELECT tenant, report_day, campaign_id, link, CAST(sum(amount) AS DECIMAL(22,2)) AS money_received FROM j
    WHERE status = 'PAID' AND amount IS NOT NULL GROUP BY ALL),
time_m AS (SELECT tenant, report_day, campaign_id, link,
    CAST((2 * 10000 * CAST(sum(time_spent) AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.0001 AS engagement_seconds
    FROM j WHERE time_spent IS NOT NULL GROUP BY ALL),
aband_m AS (SELECT tenant, report_day, campaign_id, link, count(*) AS abandoned_transactions FROM j
    WHERE status IN ('ERROR', 'DECLINED') GROUP BY ALL),
games_m AS (SELECT tenant, report_day, campaign_id, link, count(*) AS games_finished FROM j
    WHERE points_scored IS NOT NULL AND points_scored <> '' GROUP BY ALL),
m AS (
    SELECT a.tenant, a.report_day, a.campaign_id, a.link, a.date, a.views,
        coalesce(b.leads, 0) AS leads, coalesce(c.paid_leads, 0) AS paid_leads,
        coalesce(d.unique_leads, 0) AS unique_leads, coalesce(e.recuring_leads, 0) AS recuring_leads,
        CAST(coalesce(f.sms_parts, 0) AS DOUBLE) AS sms_parts, coalesce(g.giftcards_sent, 0) AS giftcards_sent,
        coalesce(h.money_received, 0) AS money_received, coalesce(k.abandoned_transactions, 0) AS abandoned_transactions,
        coalesce(l.games_finished, 0) AS games_finished, i.engagement_seconds
    FROM views_m a
    LEFT JOIN leads_m b ON b.tenant = a.tenant AND b.report_day = a.report_day AND b.campaign_id IS NOT DISTINCT FROM a.campaign_id AND b.link IS NOT DISTINCT FROM a.link
    LEFT JOIN paid_m c ON c.tenant = a.tenant AND c.report_day = a.report_day AND c.campaign_id IS NOT DISTINCT FROM a.campaign_id AND c.link IS NOT DISTINCT FROM a.link
    LEFT JOIN unique_m d ON d.tenant = a.tenant AND d.report_day = a.report_day AND d.campaign_id IS NOT DISTINCT FROM a.campaign_id AND d.link IS NOT DISTINCT FROM a.link
    LEFT JOIN recurring_m e ON e.tenant = a.tenant AND e.report_day = a.report_day AND e.campaign_id IS NOT DISTINCT FROM a.campaign_id AND e.link IS NOT DISTINCT FROM a.link
    LEFT JOIN sms_m f ON f.tenant = a.tenant AND f.report_day = a.report_day AND f.campaign_id IS NOT DISTINCT FROM a.campaign_id AND f.link IS NOT DISTINCT FROM a.link
    LEFT JOIN gift_m g ON g.tenant = a.tenant AND g.report_day = a.report_day AND g.campaign_id IS NOT DISTINCT FROM a.campaign_id AND g.link IS NOT DISTINCT FROM a.link
    LEFT JOIN money_m h ON h.tenant = a.tenant AND h.report_day = a.report_day AND h.campaign_id IS NOT DISTINCT FROM a.campaign_id AND h.link IS NOT DISTINCT FROM a.link
    LEFT JOIN time_m i ON i.tenant = a.tenant AND i.report_day = a.report_day AND i.campaign_id IS NOT DISTINCT FROM a.campaign_id AND i.link IS NOT DISTINCT FROM a.link
    LEFT JOIN aband_m k ON k.tenant = a.tenant AND k.report_day = a.report_day AND k.campaign_id IS NOT DISTINCT FROM a.campaign_id AND k.link IS NOT DISTINCT FROM a.link
    LEFT JOIN games_m l ON l.tenant = a.tenant AND l.report_day = a.report_day AND l.campaign_id IS NOT DISTINCT FROM a.campaign_id AND l.link IS NOT DISTINCT FROM a.link
),
t AS (
    SELECT tenant, report_day, campaign_id, min(date) AS date,
        count(*) FILTER (WHERE link IS NOT NULL AND link <> '') AS n_links,
        CAST(sum(views) AS BIGINT) AS views, CAST(sum(leads) AS BIGINT) AS leads,
        CAST(sum(paid_leads) AS BIGINT) AS paid_leads, CAST(sum(unique_leads) AS BIGINT) AS unique_leads,
        CAST(sum(recuring_leads) AS BIGINT) AS recuring_leads, sum(sms_parts) AS sms_parts,
        CAST(sum(giftcards_sent) AS BIGINT) AS giftcards_sent,
        CAST(coalesce(sum(money_received) FILTER (WHERE link IS NOT NULL AND NOT contains(link, 'TOTAL')), 0) AS DECIMAL(22,2)) AS money_received,
        CAST(sum(abandoned_transactions) AS BIGINT) AS abandoned_transactions,
        CAST(sum(games_finished) AS BIGINT) AS games_finished,
        CAST(floor(sum(CASE WHEN engagement_seconds IS NOT NULL THEN least(engagement_seconds, 3020399) END)) AS BIGINT) % 86400 AS engagement_total_seconds
    FROM m WHERE campaign_id IS NOT NULL GROUP BY ALL
),
lt AS (
    SELECT tenant, report_day, campaign_id, link, false AS is_total, date, views, leads, paid_leads, unique_leads,
        recuring_leads, sms_parts, giftcards_sent, money_received, abandoned_transactions, games_finished,
        engagement_seconds, CAST(NULL AS BIGINT) AS engagement_total_seconds
    FROM m WHERE campaign_id IS NOT NULL AND campaign_id <> 0 AND link IS NOT NULL AND link NOT IN ('', 'TOTAL')
    UNION ALL
    SELECT tenant, report_day, campaign_id, 'TOTAL (' || n_links || ' links)' AS link, true AS is_total, date, views, leads,
        paid_leads, unique_leads, recuring_leads, sms_parts, giftcards_sent, money_received, abandoned_transactions,
        games_finished, CAST(NULL AS DECIMAL(18,4)) AS engagement_seconds, engagement_total_seconds
    FROM t
),
r AS (
    SELECT date, campaign_id, link, views, leads, paid_leads, unique_leads, recuring_leads, sms_parts,
        CASE WHEN views > 0 THEN
            CAST(((2 * 10000 * leads + views) // (2 * views)) // 100 AS VARCHAR) || '.' ||
            lpad(CAST(((2 * 10000 * leads + views) // (2 * views)) % 100 AS VARCHAR), 2, '0') || '%'
        ELSE '0%' END AS conversion_rate,
        giftcards_sent,
        CAST(money_received AS VARCHAR) AS money_received,
        CASE WHEN paid_leads > 0 THEN
            CAST(((2 * CAST(money_received * 100 AS HUGEINT) + paid_leads) // (2 * paid_leads)) // 100 AS VARCHAR) || '.' ||
            lpad(CAST(((2 * CAST(money_received * 100 AS HUGEINT) + paid_leads) // (2 * paid_leads)) % 100 AS VARCHAR), 2, '0')
        ELSE '0' END AS avarage_payment,
        CASE
            WHEN is_total THEN
                lpad(CAST(coalesce(engagement_total_seconds, 0) // 3600 AS VARCHAR), 2, '0') || ':' ||
                lpad(CAST(coalesce(engagement_total_seconds, 0) % 3600 // 60 AS VARCHAR), 2, '0') || ':' ||
                lpad(CAST(coalesce(engagement_total_seconds, 0) % 60 AS VARCHAR), 2, '0')
            WHEN engagement_seconds IS NULL THEN '0s'
            ELSE
                (CASE WHEN CAST(floor(least(engagement_seconds, 3020399)) AS BIGINT) // 3600 < 10 THEN '0' ELSE '' END) ||
                CAST(CAST(floor(least(engagement_seconds, 3020399)) AS BIGINT) // 3600 AS VARCHAR) || ':' ||
                lpad(CAST(CAST(floor(least(engagement_seconds, 3020399)) AS BIGINT) % 3600 // 60 AS VARCHAR), 2, '0') || ':' ||
                lpad(CAST(CAST(floor(least(engagement_seconds, 3020399)) AS BIGINT) % 60 AS VARCHAR), 2, '0') ||
                CASE WHEN least(engagement_seconds, 3020399) = floor(least(engagement_seconds, 3020399)) THEN ''
                     ELSE '.' || rtrim(lpad(CAST(CAST((least(engagement_seconds, 3020399) - floor(least(engagement_seconds, 3020399))) * 10000 AS BIGINT) AS VARCHAR), 4, '0'), '0')
                END
        END AS engagement_time,
        CASE WHEN views > 0 THEN
            CAST(((2 * 10000 * abandoned_transactions + views) // (2 * views)) // 100 AS VARCHAR) || '.' ||
            lpad(CAST(((2 * 10000 * abandoned_transactions + views) // (2 * views)) % 100 AS VARCHAR), 2, '0') || '%'
        ELSE '0.00%' END AS answers_percentage,
        CAST(games_finished AS VARCHAR) AS games_finished,
        tenant, report_day, is_total
    FROM lt
)
SELECT m.tenant, m.report_day, m.campaign_id, m.link,
    CASE WHEN views > 0 THEN CAST(((2 * 10000 * abandoned_transactions + views) // (2 * views)) // 100 AS VARCHAR) || '.' ||
        lpad(CAST(((2 * 10000 * abandoned_transactions + views) // (2 * views)) % 100 AS VARCHAR), 2, '0') || '%' ELSE '0.00%' END AS answers_percentage
FROM m
