WITH joined AS (
    FROM civilian_ads JOIN skill_rows USING (ym, posting_id)
),
sizes AS (
    SELECT soc6, t, count(DISTINCT posting_id) AS size FROM joined GROUP BY ALL
),
rates AS (
    SELECT soc6, t, skill_family, count(DISTINCT posting_id) / max(size) AS rate
    FROM joined JOIN sizes USING (soc6, t)
    WHERE skill_family IS NOT NULL
    GROUP BY ALL
),
mixes AS (
    SELECT a.soc6, a.t, a.size / sum(a.size) OVER (PARTITION BY a.t) AS new_mix,
        b.size / sum(b.size) OVER (PARTITION BY a.t) AS old_mix
    FROM sizes a JOIN sizes b ON a.soc6 = b.soc6 AND a.t = b.t + 1
)
SELECT m.t, skill_family,
    sum(if(r.t < m.t, old_mix * rate, 0)) AS share_before,
    sum(if(r.t = m.t, new_mix * rate, 0)) AS share_after,
    sum(if(r.t = m.t, old_mix * rate, 0)) AS share_old_mix,
    sum(if(r.t < m.t, new_mix * rate, 0)) AS share_old_rates
FROM mixes m JOIN rates r ON m.soc6 = r.soc6 AND r.t BETWEEN m.t - 1 AND m.t
GROUP BY ALL
