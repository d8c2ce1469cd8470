-- Each published key's most recently written row.
SELECT date, campaign_id, link, views, leads, paid_leads, unique_leads, recuring_leads, sms_parts, conversion_rate,
    giftcards_sent, money_received, avarage_payment, engagement_time, answers_percentage, games_finished, created, tenant, report_day
FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant, report_day, campaign_id, link ORDER BY created DESC) AS rn
    FROM dashboard_report
) WHERE rn = 1
