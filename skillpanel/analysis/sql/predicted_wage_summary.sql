SELECT soc6, t, count(*) AS n, avg(pred_1) AS pred_1_mean, stddev_samp(pred_1) AS pred_1_std,
    avg(pred_2) AS pred_2_mean, stddev_samp(pred_2) AS pred_2_std,
    avg(abs(pred_1 - pred_2)) AS mean_abs_gap
FROM civilian_ads JOIN estimates_1 USING (posting_id) JOIN estimates_2 USING (posting_id)
GROUP BY ALL
