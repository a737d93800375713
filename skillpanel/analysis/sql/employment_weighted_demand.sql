WITH joined AS (
    FROM ads JOIN skill_rows USING (ym, posting_id) JOIN employed USING (t, soc)
    WHERE employment > 0
),
sizes AS (
    SELECT t, soc, employment, count(DISTINCT posting_id) AS size FROM joined GROUP BY ALL
),
cluster_hits AS (
    SELECT t, soc, skill_cluster, count(DISTINCT posting_id) AS hits
    FROM joined WHERE skill_cluster IS NOT NULL GROUP BY ALL
)
SELECT t, skill_cluster, sum(hits) / sum(size) AS raw_share,
    sum(employment * hits / size) / sum(employment) AS weighted_share
FROM (SELECT DISTINCT t, skill_cluster FROM cluster_hits)
    JOIN sizes USING (t)
    LEFT JOIN cluster_hits USING (t, soc, skill_cluster)
GROUP BY ALL
