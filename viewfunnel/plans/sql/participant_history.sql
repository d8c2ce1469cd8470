-- Every participant version with its validity interval.
WITH snap AS (SELECT DISTINCT * FROM participant),
chg AS (SELECT DISTINCT * FROM participant_update),
events AS (
    SELECT tenant, id, 0 AS src, CAST(NULL AS TIMESTAMP) AS changed_at, CAST(NULL AS BIGINT) AS change_id,
        'snapshot' AS op, created, name, email, telephone, status, custom_text4, report_download_email, sms_parts, coupon_send, amount, time_spent, points_scored FROM snap
    UNION ALL
    SELECT tenant, id, 1 AS src, changed_at, change_id, op, created, name, email, telephone, status, custom_text4, report_download_email, sms_parts, coupon_send, amount, time_spent, points_scored FROM chg
),
hist AS (
    SELECT *,
        sum(CASE WHEN op <> 'delete' THEN 1 ELSE 0 END) OVER w AS version,
        lead(changed_at) OVER (PARTITION BY tenant, id ORDER BY src, changed_at, change_id) AS valid_to
    FROM events
    WINDOW w AS (PARTITION BY tenant, id ORDER BY src, changed_at, change_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
versions AS (
    SELECT tenant, id, created, name, email, telephone, status, custom_text4, report_download_email, sms_parts, coupon_send, amount, time_spent, points_scored, CAST(version AS INTEGER) AS version, changed_at AS valid_from, valid_to,
        valid_to IS NULL AS is_current
    FROM hist WHERE op <> 'delete'
)
SELECT * FROM versions
