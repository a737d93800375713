WITH pay AS (
    SELECT ym, posting_id, wage_a, wage_a / avg(wage_a) OVER (PARTITION BY soc6, t) AS relative_pay
    FROM paid_ads
    WHERE wage_a > 0 AND soc2 <> '55'
)
SELECT skill, count(*) AS n, avg(wage_a) AS wage_mean, avg(relative_pay) AS premium
FROM pay JOIN basket_skills USING (ym, posting_id)
GROUP BY skill
