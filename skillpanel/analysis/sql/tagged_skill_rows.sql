SELECT nullif(posting_id, -999) AS posting_id, ym, skill,
    CASE WHEN skill_cluster NOT IN (FROM markers) THEN skill_cluster END AS skill_cluster,
    CASE WHEN skill_family NOT IN (FROM markers) THEN skill_family END AS skill_family,
    num_categories
FROM posting_skills JOIN skill_taxonomy USING (skill)
WHERE skill NOT IN (FROM markers) AND num_categories > 0
