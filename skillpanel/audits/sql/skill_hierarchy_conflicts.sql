WITH links(link_kind, child, parent, ym) AS (
    SELECT 'skill', skill, skill_cluster, ym FROM skill_rows
    UNION ALL
    SELECT 'cluster', skill_cluster, skill_family, ym FROM skill_rows
)
SELECT link_kind, child, parent, count(*) AS n, min(ym) AS first_ym, max(ym) AS last_ym,
    row_number() OVER (PARTITION BY link_kind, child ORDER BY count(*) DESC, parent) = 1 AS is_main
FROM links
WHERE child IS NOT NULL AND parent IS NOT NULL
GROUP BY link_kind, child, parent
QUALIFY count(*) OVER (PARTITION BY link_kind, child) > 1
