WITH cells AS (
    SELECT 'postings' AS table_name, *
    FROM (SELECT (ym // 100)::INTEGER AS t, COLUMNS(* EXCLUDE (ym))::VARCHAR FROM postings)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (t))))
    UNION ALL
    SELECT 'posting_skills', *
    FROM (SELECT (ym // 100)::INTEGER AS t, COLUMNS(* EXCLUDE (ym))::VARCHAR FROM posting_skills)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (t))))
)
SELECT table_name, t, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_null,
    count(marker) AS n_marker, count(DISTINCT cell) FILTER (marker IS NULL) AS n_distinct
FROM cells LEFT JOIN markers ON cell = marker
GROUP BY ALL
