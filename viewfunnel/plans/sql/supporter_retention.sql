-- Participants by first-seen week and the weeks in which they return.
WITH seen AS (
    SELECT DISTINCT v.tenant, v.participant_id, CAST(date_trunc('week', v.created) AS DATE) AS week
    FROM campaign_view v
    WHERE v.created IS NOT NULL
      AND EXISTS (SELECT 1 FROM participant p WHERE p.tenant = v.tenant AND p.id = v.participant_id)
), cohorts AS (
    SELECT tenant, participant_id, min(week) AS cohort_week FROM seen GROUP BY ALL
), sizes AS (
    SELECT tenant, cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY ALL
)
SELECT tenant, cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_later, cohort_size, count(*) AS returned
FROM seen JOIN cohorts USING (tenant, participant_id) JOIN sizes USING (tenant, cohort_week)
GROUP BY ALL
