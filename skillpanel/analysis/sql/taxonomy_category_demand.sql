WITH joined AS (
    SELECT soc6, t, posting_id, skill FROM civilian_ads JOIN skill_rows USING (ym, posting_id)
),
sizes AS (
    SELECT soc6, t, count(DISTINCT posting_id) AS n_postings FROM joined GROUP BY ALL
),
skill_labels AS (
    SELECT skill, lower(unnest(categories)) AS category FROM skill_taxonomy WHERE num_categories > 0
)
SELECT soc6, t, category, count(DISTINCT posting_id) AS n, n_postings,
    n / n_postings AS posting_share
FROM joined JOIN skill_labels USING (skill) JOIN sizes USING (soc6, t)
WHERE category IS NOT NULL
GROUP BY soc6, t, category, n_postings
