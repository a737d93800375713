WITH dated AS (
    SELECT (ym // 100)::INTEGER AS t, posting_id, skill FROM skill_rows
),
sizes AS (
    SELECT t, count(DISTINCT posting_id) AS size FROM dated GROUP BY t
),
shares AS (
    SELECT skill, t, count(DISTINCT posting_id) AS n, n / max(size) AS share
    FROM dated JOIN sizes USING (t)
    GROUP BY skill, t
),
listed AS (
    SELECT skill, t FROM shares
    UNION
    SELECT skill, t + 1 FROM shares WHERE t + 1 IN (SELECT t FROM sizes)
)
SELECT l.skill, l.t, coalesce(a.n, 0) AS n, coalesce(a.share, 0) AS posting_share,
    CASE WHEN y.t IS NOT NULL THEN coalesce(b.share, 0) END AS previous_share,
    coalesce(a.share, 0) / b.share AS growth,
    (SELECT min(t) FROM shares WHERE skill = l.skill) AS first_year
FROM listed l
    LEFT JOIN shares a ON a.skill = l.skill AND a.t = l.t
    LEFT JOIN shares b ON b.skill = l.skill AND b.t = l.t - 1
    LEFT JOIN sizes y ON y.t = l.t - 1
