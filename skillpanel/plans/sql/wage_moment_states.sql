SELECT soc6, ym, count(*) AS n, avg(wage_a) AS mean, var_pop(wage_a) * count(*) AS m2
FROM paid_ads
WHERE soc IS NOT NULL
GROUP BY ALL
