-- Cleaned views of the input tables, shared by all definitions.
WITH markers(marker) AS (
    VALUES ('-999'), ('-999.0'), ('na'), ('NA'), ('N/A'), ('NULL'), ('nan'), ('NaN'), ('')
),
unmarked_ads AS (
    SELECT
        nullif(posting_id, -999) AS posting_id,
        ym,
        CASE WHEN soc NOT IN (FROM markers) THEN soc END AS soc,
        CASE WHEN employer NOT IN (FROM markers) THEN employer END AS employer,
        CASE WHEN sector NOT IN (FROM markers) THEN sector END AS sector,
        CASE WHEN msa NOT IN (FROM markers) THEN msa END AS msa,
        CASE WHEN fips NOT IN (FROM markers) THEN fips END AS fips_text,
        CASE WHEN fips_state NOT IN (FROM markers) THEN fips_state END AS fips_state,
        CASE WHEN fips_county NOT IN (FROM markers) THEN fips_county END AS fips_county,
        CASE WHEN naics3 NOT IN (FROM markers) THEN naics3 END AS naics3_text,
        TRY_CAST(regexp_extract(COLUMNS('^naics[3-6]$'), '^([0-9]{1,9})(\.0)?$', 1) AS BIGINT),
        nullif(nullif(COLUMNS('^(min|max)_(salary|hourly)$'), -999), 'NaN'::DOUBLE)
    FROM postings
),
ads AS (
    SELECT
        *,
        (ym // 100)::INTEGER AS t,
        replace(soc, '-', '') AS soc6,
        left(soc6, 4) AS soc4,
        left(soc6, 2) AS soc2,
        left(naics3::VARCHAR, 2)::BIGINT AS naics2,
        if(regexp_full_match(fips_text, '[0-9]{4}'), '0' || fips_text, fips_text) AS fips,
        CASE
            WHEN soc LIKE '11%' THEN 'is_top_manager'
            WHEN regexp_matches(soc, '^(1[3-9]|2[0-9]|3[01])') THEN 'is_professional'
            WHEN regexp_matches(soc, '^(3[3-9]|4[0-9]|5[0-4])') AND soc LIKE '%-10%'
                THEN 'is_middle_manager'
            WHEN soc IS NOT NULL THEN 'other'
        END AS occ_type,
        regexp_replace(
            trim(lower(regexp_replace(employer, '[\x09-\x0D]', '', 'g')), ' '),
            '([ ,]+(lp|llp|lllp|llc|lc|ltd|co|pllc|rllp|rlllp|corp|inc|incorporated|chtd'
                || '|l\.p|l\.l\.p|l\.l\.l\.p|l\.l\.c|l\.c|l\.t\.d|c\.o|p\.l\.l\.c'
                || '|r\.l\.l\.p|r\.l\.l\.l\.p|p\.c|s\.p\.a)\.?)+$',
            ''
        ) AS employer_stem,
        nullif(employer_stem, '') AS employer_clean,
        list_avg([min_salary, max_salary]) AS wage_a,
        list_avg([min_hourly, max_hourly]) AS wage_h
    FROM unmarked_ads
),
civilian_ads AS (
    FROM ads WHERE soc2 <> '55'
),
paid_ads AS (
    FROM ads WHERE posting_id IS NOT NULL AND wage_a <> 0 AND wage_h IS DISTINCT FROM 0
),
skill_rows AS (
    SELECT * REPLACE (
        regexp_replace(skill, '[\x09-\x0D]', '', 'g') AS skill,
        CASE WHEN skill_cluster NOT IN (FROM markers)
            THEN regexp_replace(skill_cluster, '[\x09-\x0D]', '', 'g') END AS skill_cluster,
        CASE WHEN skill_family NOT IN (FROM markers)
            THEN regexp_replace(skill_family, '[\x09-\x0D]', '', 'g') END AS skill_family
    )
    FROM posting_skills
    WHERE posting_id <> -999 AND skill NOT IN (FROM markers)
),
breadths AS (
    SELECT ym, posting_id, count(DISTINCT skill) AS s_n, count(DISTINCT skill_cluster) AS sc_n,
        count(DISTINCT skill_family) AS scf_n
    FROM skill_rows
    GROUP BY ALL
),
basket_skills AS (
    SELECT DISTINCT ym, posting_id, skill FROM skill_rows
),
detailed_wages AS (
    SELECT
        survey_year AS t,
        occ_code AS soc,
        TRY_CAST(regexp_extract(tot_emp, '^[0-9]{1,12}$') AS BIGINT) AS tot_emp,
        TRY_CAST(regexp_extract(COLUMNS('^[ah]_mean$'), '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE)
    FROM wage_survey
    WHERE (survey_year IN (2010, 2011) AND grp IS NULL)
        OR (survey_year BETWEEN 2012 AND 2018 AND occ_group = 'detailed')
),
published_wages AS (
    SELECT *, tot_emp / nullif(sum(tot_emp) OVER (PARTITION BY t), 0) AS emp_share
    FROM detailed_wages
    WHERE h_mean IS NOT NULL AND a_mean IS NOT NULL
),
employed AS (
    SELECT t, soc, sum(tot_emp)::BIGINT AS employment
    FROM published_wages
    WHERE soc IS NOT NULL AND tot_emp IS NOT NULL
    GROUP BY ALL
),
estimates_1 AS (
    SELECT posting_id, nullif(nullif(pred_wage, -999), 'NaN'::DOUBLE) AS pred_1
    FROM predicted_wages_1 WHERE posting_id <> -999
),
estimates_2 AS (
    SELECT posting_id, nullif(nullif(pred_wage, -999), 'NaN'::DOUBLE) AS pred_2
    FROM predicted_wages_2 WHERE posting_id <> -999
)
