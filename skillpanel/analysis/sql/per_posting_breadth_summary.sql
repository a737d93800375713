WITH units AS (
    SELECT DISTINCT ym, posting_id, soc6, t, coalesce(s_n, 0) AS s_n
    FROM civilian_ads LEFT JOIN breadths USING (ym, posting_id)
    WHERE posting_id IS NOT NULL
)
SELECT soc6, t, count(*) AS n_postings, count(*) FILTER (s_n = 0) AS n_without_skills,
    avg(s_n) AS s_n_mean, stddev_samp(s_n) AS s_n_std, median(s_n) AS s_n_median,
    sum(s_n * s_n) / nullif(sum(s_n), 0) AS s_n_row_mean
FROM units
GROUP BY ALL
