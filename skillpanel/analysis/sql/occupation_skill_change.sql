WITH shares AS (
    SELECT soc6, t, skill, sum(1 / s_n) / sum(sum(1 / s_n)) OVER (PARTITION BY soc6, t) AS share
    FROM civilian_ads JOIN skill_rows USING (ym, posting_id) JOIN breadths USING (ym, posting_id)
    GROUP BY soc6, t, skill
),
mixes AS (
    SELECT soc6, t, count(*) AS n, sqrt(sum(share * share)) AS norm FROM shares GROUP BY ALL
),
common AS (
    SELECT a.soc6, a.t, sum(a.share * b.share) AS dot, sum(least(a.share, b.share)) AS smaller,
        count(*) AS n
    FROM shares a JOIN shares b ON a.soc6 = b.soc6 AND a.skill = b.skill AND a.t = b.t + 1
    GROUP BY ALL
)
SELECT a.soc6, a.t, coalesce(dot, 0) / (a.norm * b.norm) AS cosine, coalesce(smaller, 0) AS overlap,
    a.n - coalesce(c.n, 0) AS n_added, b.n - coalesce(c.n, 0) AS n_dropped,
    coalesce(c.n, 0) AS n_kept
FROM mixes a
    JOIN mixes b ON a.soc6 = b.soc6 AND a.t = b.t + 1
    LEFT JOIN common c ON a.soc6 = c.soc6 AND a.t = c.t
