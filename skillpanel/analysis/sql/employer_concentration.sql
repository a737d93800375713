WITH sizes AS (
    SELECT msa, soc6, t, employer_clean, count(DISTINCT posting_id) AS size,
        size / sum(size) OVER (PARTITION BY msa, soc6, t) AS share
    FROM civilian_ads
    WHERE posting_id IS NOT NULL AND msa IS NOT NULL AND employer_clean IS NOT NULL
    GROUP BY msa, soc6, t, employer_clean
)
SELECT msa, soc6, t, count(*) AS n_employers, sum(size)::BIGINT AS n_postings,
    sum(share * share) AS hhi,
    first(employer_clean ORDER BY size DESC, employer_clean) AS top_employer
FROM sizes
GROUP BY ALL
