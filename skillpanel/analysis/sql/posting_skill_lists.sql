SELECT ym, posting_id, list(skill ORDER BY skill) AS skills,
    list(lower(skill) ORDER BY skill) AS skills_lower, s_n, sc_n, scf_n
FROM basket_skills JOIN breadths USING (ym, posting_id)
GROUP BY ALL
