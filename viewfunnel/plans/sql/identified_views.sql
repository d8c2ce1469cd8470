-- Distinct views whose participant exists in the same tenant.
WITH v AS (SELECT DISTINCT * FROM campaign_view), p AS (SELECT DISTINCT * FROM participant)
SELECT v.view_id, v.tenant, v.campaign_id, v.view_r, v.participant_id, v.created, p.created AS p_created, p.name AS p_name, p.email AS p_email, p.telephone AS p_telephone, p.status AS p_status, p.custom_text4 AS p_custom_text4, p.report_download_email AS p_report_download_email, p.sms_parts AS p_sms_parts, p.coupon_send AS p_coupon_send, p.amount AS p_amount, p.time_spent AS p_time_spent, p.points_scored AS p_points_scored
FROM v JOIN p ON p.tenant = v.tenant AND p.id = v.participant_id
