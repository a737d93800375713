SELECT employer, t, count(*) AS n, avg(s_n) AS mean, stddev_pop(s_n) AS std_pop,
    coalesce(stddev_samp(s_n), 0) AS std_samp
FROM ads JOIN breadths USING (ym, posting_id)
WHERE employer IS NOT NULL
GROUP BY ALL
