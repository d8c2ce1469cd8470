-- The published report's text columns turned back into numbers.
SELECT tenant, report_day, campaign_id, link, created,
    TRY_CAST(nullif(regexp_extract(conversion_rate, '^\s*(-?\d+(\.\d+)?)%\s*$', 1), '') AS DECIMAL(10,2)) AS conversion_pct,
    TRY_CAST(nullif(regexp_extract(answers_percentage, '^\s*(-?\d+(\.\d+)?)%\s*$', 1), '') AS DECIMAL(10,2)) AS abandonment_pct,
    TRY_CAST(trim(money_received) AS DECIMAL(22,2)) AS money,
    TRY_CAST(trim(avarage_payment) AS DECIMAL(22,2)) AS average_payment,
    CAST(CASE
        WHEN engagement_time = '0s' THEN 0
        WHEN regexp_matches(engagement_time, '^(-?)(\d+):([0-5]\d):([0-5]\d(\.\d+)?)$') THEN
            CAST(split_part(engagement_time, ':', 1) AS DECIMAL(18,4)) * 3600
            + CAST(split_part(engagement_time, ':', 2) AS DECIMAL(18,4)) * 60
            + CAST(split_part(engagement_time, ':', 3) AS DECIMAL(18,4))
    END AS DECIMAL(18,4)) AS engagement_seconds,
    CASE WHEN regexp_matches(games_finished, '^\s*\d+\s*$') THEN CAST(trim(games_finished) AS BIGINT) END AS games
FROM dashboard_report
