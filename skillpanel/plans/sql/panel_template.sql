-- The long form of a panel. The names in braces are filled in for each run.
WITH joined AS (
    FROM ({postings}) JOIN skill_rows USING (ym, posting_id) JOIN breadths USING (ym, posting_id)
),
demand AS (
    SELECT 'skill' AS row_kind, {dims}, t, skill AS item, count(*) AS n, sum(1 / s_n) AS weight
    FROM joined GROUP BY ALL
    UNION ALL
    SELECT 'cluster', {dims}, t, skill_cluster, count(DISTINCT posting_id), sum(1 / sc_n)
    FROM joined WHERE skill_cluster IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'family', {dims}, t, skill_family, count(DISTINCT posting_id), sum(1 / scf_n)
    FROM joined WHERE skill_family IS NOT NULL GROUP BY ALL
),
summaries AS (
    SELECT if(grouping({dims}) = 0, 'entity', 'period') AS row_kind, {dims}, t, count(*) AS n,
        avg(s_n) AS s_n_mean, stddev_samp(s_n) AS s_n_std, median(s_n) AS s_n_median,
        avg(sc_n) AS sc_n_mean, stddev_samp(sc_n) AS sc_n_std, median(sc_n) AS sc_n_median,
        avg(scf_n) AS scf_n_mean, stddev_samp(scf_n) AS scf_n_std, median(scf_n) AS scf_n_median
        {wages}
    FROM joined
    GROUP BY GROUPING SETS (({dims}, t), (t))
)
SELECT * {extra}
FROM (FROM demand UNION ALL BY NAME FROM summaries)
WHERE row_kind = 'period' OR {has_entity}
