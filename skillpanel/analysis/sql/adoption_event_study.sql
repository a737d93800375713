WITH shares AS (
    SELECT employer_clean, t, avg((occ_type LIKE '%manager')::INTEGER) AS share
    FROM (SELECT DISTINCT employer_clean, t, posting_id, occ_type FROM ads)
    WHERE posting_id IS NOT NULL AND occ_type IS NOT NULL AND employer_clean IS NOT NULL
    GROUP BY ALL
),
adoptions AS (
    SELECT employer_clean, skill_family, min(t) AS adopted
    FROM ads JOIN skill_rows USING (ym, posting_id)
    WHERE skill_family IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT skill_family, b.t + 1 AS cohort, s.t, b.share AS base, s.share,
        adopted = b.t + 1 AS is_adopter,
        adopted IS NULL OR adopted > greatest(b.t + 1, s.t) AS is_control
    FROM shares b JOIN shares s USING (employer_clean)
        CROSS JOIN (SELECT DISTINCT skill_family FROM adoptions)
        LEFT JOIN adoptions USING (employer_clean, skill_family)
    WHERE b.t <> s.t
)
SELECT skill_family, cohort, t,
    count(*) FILTER (is_adopter) AS n_adopters, count(*) FILTER (is_control) AS n_controls,
    avg(base) FILTER (is_adopter) AS adopter_base, avg(share) FILTER (is_adopter) AS adopter_share,
    avg(base) FILTER (is_control) AS control_base, avg(share) FILTER (is_control) AS control_share
FROM compared
GROUP BY ALL
HAVING n_adopters > 0
