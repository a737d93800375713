WITH dated AS (
    SELECT ym // 100 * 12 + ym % 100 - 1 AS m, posting_id, skill_cluster FROM skill_rows
),
totals AS (
    SELECT m, count(DISTINCT posting_id) AS n FROM dated GROUP BY m
),
counts AS (
    SELECT skill_cluster, m, count(DISTINCT posting_id) AS n
    FROM dated WHERE skill_cluster IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT skill_cluster, unnest(generate_series(min(m), (SELECT max(m) FROM totals))) AS m
    FROM counts GROUP BY skill_cluster
),
series AS (
    SELECT c.skill_cluster, c.m, coalesce(sum(k.n) FILTER (k.m = c.m), 0)::BIGINT AS n,
        coalesce(sum(k.n), 0)::BIGINT AS n_12m
    FROM calendar c
        LEFT JOIN counts k ON k.skill_cluster = c.skill_cluster AND k.m BETWEEN c.m - 11 AND c.m
    GROUP BY ALL
)
SELECT skill_cluster, (m // 12 * 100 + m % 12 + 1)::INTEGER AS ym, n, n_12m,
    n_12m / (SELECT sum(a.n) FROM totals a WHERE a.m BETWEEN s.m - 11 AND s.m) AS share_12m
FROM series s
