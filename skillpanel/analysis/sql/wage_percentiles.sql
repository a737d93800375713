SELECT soc6, t, count(*) AS n, quantile_cont(wage_a, 0.1) AS p10, quantile_cont(wage_a, 0.5) AS p50,
    quantile_cont(wage_a, 0.9) AS p90, p90 / nullif(p10, 0) AS spread
FROM paid_ads
WHERE soc2 <> '55'
GROUP BY soc6, t
