SELECT employer, any_value(employer_stem) AS employer_clean, count(*) AS n
FROM ads
WHERE employer IS NOT NULL
GROUP BY employer
