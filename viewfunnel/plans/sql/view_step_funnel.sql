-- Views per campaign link and how many reach each step, all before it included.
WITH s AS (
    SELECT DISTINCT tenant, view_id, step, done_at FROM view_step WHERE done_at IS NOT NULL
), a AS (
    SELECT tenant, view_id, min(done_at) AS t1 FROM s WHERE step = 'game_start' GROUP BY ALL
), b AS (
    SELECT tenant, view_id, min(done_at) AS t2 FROM a JOIN s USING (tenant, view_id) WHERE step = 'game_end' AND done_at >= t1 GROUP BY ALL
), c AS (
    SELECT tenant, view_id, min(done_at) AS t3 FROM b JOIN s USING (tenant, view_id) WHERE step = 'contact_open' AND done_at >= t2 GROUP BY ALL
), d AS (
    SELECT tenant, view_id, min(done_at) AS t4 FROM c JOIN s USING (tenant, view_id) WHERE step = 'contact_sent' AND done_at >= t3 GROUP BY ALL
), e AS (
    SELECT tenant, view_id, min(done_at) AS t5 FROM d JOIN s USING (tenant, view_id) WHERE step = 'checkout' AND done_at >= t4 GROUP BY ALL
)
SELECT v.tenant, campaign_id, view_r AS link, count(*) AS views, count(t1) AS game_start, count(t2) AS game_end,
       count(t3) AS contact_open, count(t4) AS contact_sent, count(t5) AS checkout
FROM (SELECT DISTINCT * FROM campaign_view WHERE campaign_id IS NOT NULL) v
LEFT JOIN a USING (tenant, view_id) LEFT JOIN b USING (tenant, view_id) LEFT JOIN c USING (tenant, view_id)
LEFT JOIN d USING (tenant, view_id) LEFT JOIN e USING (tenant, view_id)
GROUP BY ALL
