WITH profiles AS (
    SELECT soc6, skill_cluster, count(DISTINCT posting_id) AS n,
        sqrt(sum(n * n) OVER (PARTITION BY soc6)) AS norm
    FROM civilian_ads JOIN skill_rows USING (ym, posting_id)
    WHERE skill_cluster IS NOT NULL
    GROUP BY soc6, skill_cluster
),
cosines AS (
    SELECT a.soc6, b.soc6 AS neighbour, sum(a.n * b.n) / max(a.norm * b.norm) AS cosine,
        count(*) AS n_shared
    FROM profiles a JOIN profiles b ON a.skill_cluster = b.skill_cluster AND a.soc6 <> b.soc6
    GROUP BY ALL
)
SELECT soc6,
    row_number() OVER (PARTITION BY soc6 ORDER BY round(cosine, 9) DESC, neighbour)::INTEGER
        AS place,
    neighbour, cosine, n_shared
FROM cosines
QUALIFY place <= 5
