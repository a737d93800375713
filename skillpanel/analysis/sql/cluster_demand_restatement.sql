WITH dated AS (
    SELECT *, (ym // 100)::INTEGER AS t FROM skill_rows
),
filings AS (
    SELECT skill, t, skill_cluster, count(DISTINCT posting_id) AS n
    FROM dated WHERE skill_cluster IS NOT NULL GROUP BY ALL
),
latest AS (
    SELECT skill, skill_cluster FROM filings
    QUALIFY row_number() OVER (PARTITION BY skill ORDER BY t DESC, n DESC, skill_cluster) = 1
),
filed AS (
    SELECT DISTINCT t, skill_cluster, posting_id, 1 AS was
    FROM dated WHERE skill_cluster IS NOT NULL
),
restated AS (
    SELECT DISTINCT t, latest.skill_cluster, posting_id, 1 AS now
    FROM dated JOIN latest USING (skill)
)
SELECT t, skill_cluster, count(was) AS n_filed, count(now) AS n_restated,
    count(*) - count(was) AS n_gained, count(*) - count(now) AS n_lost
FROM filed FULL JOIN restated USING (t, skill_cluster, posting_id)
GROUP BY ALL
