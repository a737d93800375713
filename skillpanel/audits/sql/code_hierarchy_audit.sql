WITH verdicts(t, check_name, applies, passes) AS (
    SELECT t, 'soc', soc IS NOT NULL, regexp_full_match(soc, '[0-9]{2}-[0-9]{4}') FROM ads
    UNION ALL
    SELECT t, 'naics3', naics3_text IS NOT NULL, naics3 BETWEEN 100 AND 999 FROM ads
    UNION ALL
    SELECT t, 'naics4', naics4 + naics3 IS NOT NULL, naics4 // 10 = naics3 FROM ads
    UNION ALL
    SELECT t, 'naics5', naics5 + naics4 IS NOT NULL, naics5 // 10 = naics4 FROM ads
    UNION ALL
    SELECT t, 'naics6', naics6 + naics5 IS NOT NULL, naics6 // 10 = naics5 FROM ads
    UNION ALL
    SELECT t, 'fips', (fips_text || fips_state || fips_county) IS NOT NULL,
        fips_text = fips_state || fips_county
    FROM ads
)
SELECT t, check_name, count(*) FILTER (applies) AS n_checked,
    count(*) FILTER (applies AND passes IS NOT TRUE) AS n_failed
FROM verdicts
GROUP BY ALL
