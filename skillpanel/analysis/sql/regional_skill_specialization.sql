WITH cells AS (
    SELECT t, msa, skill_cluster, count(DISTINCT posting_id) AS n
    FROM ads JOIN skill_rows USING (ym, posting_id)
    WHERE msa IS NOT NULL AND skill_cluster IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    (n / sum(n) OVER (PARTITION BY t, msa))
        / (sum(n) OVER (PARTITION BY t, skill_cluster) / sum(n) OVER (PARTITION BY t))
        AS location_quotient
FROM cells
