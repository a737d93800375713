WITH posted AS (
    SELECT t, soc, count(DISTINCT posting_id) AS n
    FROM ads
    WHERE t BETWEEN 2010 AND 2018 AND soc IS NOT NULL AND posting_id IS NOT NULL
    GROUP BY ALL
)
SELECT t, soc, coalesce(n, 0) AS n_postings, employment,
    coalesce(n, 0) / sum(n) OVER (PARTITION BY t) AS posting_share,
    employment / nullif(sum(employment) OVER (PARTITION BY t), 0) AS emp_share,
    posting_share / nullif(emp_share, 0) AS representation
FROM posted FULL JOIN employed USING (t, soc)
