SELECT soc, t, count(*) AS n, avg(wage_a) AS ad_mean, avg(estimate) AS pred_mean, survey_mean,
    ad_mean / nullif(survey_mean, 0) AS ad_to_survey
FROM paid_ads
    LEFT JOIN (SELECT posting_id, avg(pred_2) AS estimate FROM estimates_2 GROUP BY ALL)
        USING (posting_id)
    LEFT JOIN (SELECT soc, t, avg(a_mean) AS survey_mean FROM published_wages GROUP BY ALL)
        USING (soc, t)
WHERE soc IS NOT NULL
GROUP BY soc, t, survey_mean
