SELECT sector, soc2, t, count(*) AS n,
    avg(is_specialized) FILTER (is_specialized IN (0, 1)) AS specialized_share,
    avg(is_baseline) FILTER (is_baseline IN (0, 1)) AS baseline_share,
    avg(is_software) FILTER (is_software IN (0, 1)) AS software_share
FROM civilian_ads JOIN skill_rows USING (ym, posting_id)
WHERE sector IS NOT NULL
GROUP BY ALL
