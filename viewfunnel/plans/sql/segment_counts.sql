-- Participants per tenant in each of the ten report segments.
WITH p AS (SELECT DISTINCT * FROM participant)
SELECT tenant, count(*) AS participants,
    count(*) FILTER (WHERE telephone IS NOT NULL OR name IS NOT NULL OR email IS NOT NULL) AS n_is_lead,
    count(*) FILTER (WHERE status = 'PAID') AS n_is_paid,
    count(*) FILTER (WHERE status = 'PAID' AND telephone IS NOT NULL) AS n_is_paid_phone,
    count(*) FILTER (WHERE custom_text4 = 'ACTIVE' AND telephone IS NOT NULL) AS n_is_recurring,
    count(*) FILTER (WHERE report_download_email IS NOT NULL OR sms_parts IS NOT NULL) AS n_has_sms,
    count(*) FILTER (WHERE coupon_send = 1) AS n_has_coupon,
    count(*) FILTER (WHERE status = 'PAID' AND amount IS NOT NULL) AS n_has_payment,
    count(*) FILTER (WHERE time_spent IS NOT NULL) AS n_has_time,
    count(*) FILTER (WHERE status IN ('ERROR', 'DECLINED')) AS n_is_abandoned,
    count(*) FILTER (WHERE points_scored IS NOT NULL AND points_scored <> '') AS n_has_score
FROM p GROUP BY tenant
