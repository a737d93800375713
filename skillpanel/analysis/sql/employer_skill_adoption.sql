WITH asked AS (
    SELECT DISTINCT skill, employer_clean, t
    FROM ads JOIN skill_rows USING (ym, posting_id)
    WHERE employer_clean IS NOT NULL
),
debuts AS (
    SELECT skill, employer_clean, min(t) AS debut FROM asked GROUP BY ALL
)
SELECT a.skill, a.t, count(*) AS n_employers, count(*) FILTER (a.t = debut) AS n_new,
    count(b.t) AS n_continuing,
    (SELECT count(*) FROM debuts e WHERE e.skill = a.skill AND e.debut <= a.t) AS n_ever
FROM asked a
    JOIN debuts d ON a.skill = d.skill AND a.employer_clean = d.employer_clean
    LEFT JOIN asked b ON a.skill = b.skill AND a.employer_clean = b.employer_clean AND a.t = b.t + 1
GROUP BY a.skill, a.t
