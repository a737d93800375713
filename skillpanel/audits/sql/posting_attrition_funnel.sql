SELECT t, count(*) AS n_rows,
    count(*) FILTER (soc IS NULL) AS n_no_soc,
    count(*) FILTER (soc2 = '55') AS n_military,
    count(*) FILTER (soc2 <> '55' AND naics3 IS NULL) AS n_no_industry,
    count(naics3) FILTER (soc2 <> '55' AND posting_id IS NULL) AS n_no_id,
    count(naics3) FILTER (soc2 <> '55' AND posting_id IS NOT NULL AND s_n IS NULL) AS n_no_skills,
    count(naics3) FILTER (soc2 <> '55' AND s_n IS NOT NULL) AS n_kept
FROM ads LEFT JOIN breadths USING (ym, posting_id)
GROUP BY t
