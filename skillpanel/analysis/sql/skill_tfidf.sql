WITH counts AS (
    SELECT soc6, t, skill, count(*) AS n
    FROM civilian_ads JOIN skill_rows USING (ym, posting_id)
    GROUP BY ALL
)
SELECT *,
    count(*) OVER (PARTITION BY t, skill) AS n_occupations,
    n / sum(n) OVER (PARTITION BY soc6, t) AS tf,
    tf * ln(count(DISTINCT soc6) OVER (PARTITION BY t) / n_occupations) AS tfidf
FROM counts
