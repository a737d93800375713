WITH keyed AS (
    SELECT 'postings' AS table_name, ym, count(*) AS copies, count(DISTINCT postings) AS variants
    FROM postings
    WHERE posting_id <> -999
    GROUP BY ym, posting_id
    UNION ALL
    SELECT 'posting_skills', ym, count(*), count(DISTINCT posting_skills)
    FROM posting_skills
    WHERE posting_id <> -999 AND skill NOT IN (FROM markers)
    GROUP BY ym, posting_id, regexp_replace(skill, '[\x09-\x0D]', '', 'g')
)
SELECT table_name, ym, sum(copies)::BIGINT AS n_rows, count(*) AS n_keys,
    count(*) FILTER (copies > 1) AS n_repeated, count(*) FILTER (variants > 1) AS n_conflicting,
    max(copies) AS max_copies
FROM keyed
GROUP BY ALL
