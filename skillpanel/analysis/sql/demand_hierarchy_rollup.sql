SELECT
    (6 - 2 * (grouping(soc2) + grouping(soc4) + grouping(soc6)))::INTEGER AS soc_depth,
    coalesce(soc6, soc4, soc2, 'all') AS soc_code,
    CASE WHEN grouping(naics3) = 0 THEN 3 WHEN grouping(naics2) = 0 THEN 2 ELSE 0 END
        AS naics_depth,
    coalesce(naics3::VARCHAR, naics2::VARCHAR, 'all') AS naics_code,
    t, skill_family, count(DISTINCT posting_id) AS n, count(DISTINCT skill) AS n_skills
FROM civilian_ads JOIN skill_rows USING (ym, posting_id)
WHERE naics3 IS NOT NULL AND skill_family IS NOT NULL
GROUP BY t, skill_family, ROLLUP (soc2, soc4, soc6), ROLLUP (naics2, naics3)
