SELECT soc2, count(*) OVER so_far AS n, ym, posting_id, wage_a, avg(wage_a) OVER so_far AS mean,
    var_pop(wage_a) OVER so_far * count(*) OVER so_far AS m2
FROM paid_ads
WHERE soc IS NOT NULL
WINDOW so_far AS (PARTITION BY soc2 ORDER BY ym, posting_id, wage_a ROWS UNBOUNDED PRECEDING)
