WITH posted AS (
    SELECT DISTINCT ym, posting_id, true AS has_ad FROM ads WHERE posting_id IS NOT NULL
),
seen AS (
    FROM posted FULL JOIN breadths USING (ym, posting_id)
),
outcomes AS (
    SELECT ym, CASE
        WHEN has_ad THEN if(s_n IS NULL, 'without_skills', 'matched')
        WHEN EXISTS (FROM posted p WHERE p.posting_id = s.posting_id AND p.ym < s.ym) THEN 'late'
        WHEN EXISTS (FROM posted p WHERE p.posting_id = s.posting_id AND p.ym > s.ym) THEN 'early'
        ELSE 'orphan'
    END AS outcome
    FROM seen s
)
SELECT ym, count(*) FILTER (outcome = 'matched') AS n_matched,
    count(*) FILTER (outcome = 'without_skills') AS n_without_skills,
    count(*) FILTER (outcome = 'late') AS n_late, count(*) FILTER (outcome = 'early') AS n_early,
    count(*) FILTER (outcome = 'orphan') AS n_orphan
FROM outcomes
GROUP BY ym
