SELECT employer, t, skill, count(*) AS n, row_number() OVER (ORDER BY t, employer, skill) AS row_no
FROM ads JOIN skill_rows USING (ym, posting_id)
WHERE employer IS NOT NULL
GROUP BY employer, t, skill
