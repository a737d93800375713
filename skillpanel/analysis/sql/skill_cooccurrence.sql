WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY skill) AS n FROM basket_skills
),
shared AS (
    SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b
    FROM sized a JOIN sized b USING (ym, posting_id)
    WHERE a.skill < b.skill
    GROUP BY ALL
)
SELECT *, n_both * (SELECT count(*) FROM breadths) / (n_a * n_b) AS lift,
    n_both / (n_a + n_b - n_both) AS jaccard
FROM shared
WHERE n_both >= 5
