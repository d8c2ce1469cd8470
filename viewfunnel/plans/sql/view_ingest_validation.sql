-- Every raw view labelled accepted or quarantined with a reason.
WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY view_id) AS copy FROM campaign_view),
labelled AS (
    SELECT view_id, tenant, campaign_id, view_r, participant_id, created,
        CASE WHEN created IS NULL THEN 'no_time' WHEN campaign_id IS NULL THEN 'no_campaign'
             WHEN copy > 1 THEN 'repeat' END AS reason
    FROM numbered
)
SELECT view_id, tenant, campaign_id, view_r, participant_id, created, reason IS NULL AS accepted, reason FROM labelled
