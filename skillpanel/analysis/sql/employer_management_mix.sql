WITH mixes AS (
    SELECT employer_clean, t,
        count(DISTINCT posting_id) FILTER (occ_type = 'is_top_manager') AS n_top_manager,
        count(DISTINCT posting_id) FILTER (occ_type = 'is_professional') AS n_professional,
        count(DISTINCT posting_id) FILTER (occ_type = 'is_middle_manager') AS n_middle_manager,
        count(DISTINCT posting_id) FILTER (occ_type = 'other') AS n_other,
        (n_top_manager + n_middle_manager) / count(DISTINCT (posting_id, occ_type)) AS manager_share
    FROM ads
    WHERE posting_id IS NOT NULL AND soc IS NOT NULL AND employer_clean IS NOT NULL
    GROUP BY employer_clean, t
)
SELECT a.*, b.manager_share AS previous_share
FROM mixes a LEFT JOIN mixes b ON a.employer_clean = b.employer_clean AND a.t = b.t + 1
