-- The ten report flags of every distinct participant.
WITH p AS (SELECT DISTINCT * FROM participant)
SELECT tenant, id,
    coalesce(telephone IS NOT NULL OR name IS NOT NULL OR email IS NOT NULL, false) AS is_lead,
    coalesce(status = 'PAID', false) AS is_paid,
    coalesce(status = 'PAID' AND telephone IS NOT NULL, false) AS is_paid_phone,
    coalesce(custom_text4 = 'ACTIVE' AND telephone IS NOT NULL, false) AS is_recurring,
    coalesce(report_download_email IS NOT NULL OR sms_parts IS NOT NULL, false) AS has_sms,
    coalesce(coupon_send = 1, false) AS has_coupon,
    coalesce(status = 'PAID' AND amount IS NOT NULL, false) AS has_payment,
    coalesce(time_spent IS NOT NULL, false) AS has_time,
    coalesce(status IN ('ERROR', 'DECLINED'), false) AS is_abandoned,
    coalesce(points_scored IS NOT NULL AND points_scored <> '', false) AS has_score
FROM p
