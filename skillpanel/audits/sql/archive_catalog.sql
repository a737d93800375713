WITH archives AS (
    SELECT file_path, split_part(file_path, '/', 1) AS feed,
        split_part(file_path, '/', 2) AS dataset,
        TRY_CAST(replace(regexp_extract(file_path, '[0-9]{4}-(0[1-9]|1[0-2])'), '-', '') AS INTEGER)
            AS ym,
        length(hex(file_bytes)) // 2 AS size_bytes,
        coalesce(
            dataset IN ('Main', 'Skill') AND (ym // 100 = 2007 OR ym // 100 BETWEEN 2010 AND 2020),
            false
        ) AS is_wanted
    FROM feed_archives
    WHERE file_path LIKE '%/%/%' AND contains(split_part(file_path, '/', -1), '.zip')
)
SELECT * EXCLUDE (is_wanted),
    is_wanted AND file_path = min(file_path) OVER (PARTITION BY feed, dataset, ym) AS is_chosen,
    is_chosen AND count(DISTINCT dataset) OVER (PARTITION BY feed, ym, is_wanted) = 1
        AS lacks_partner
FROM archives
