SELECT t AS survey_year, count(h_mean) AS n_with_wage, count(*) - count(h_mean) AS n_without_wage,
    coalesce(sum(tot_emp) FILTER (h_mean IS NOT NULL), 0)::BIGINT AS emp_with_wage,
    coalesce(sum(tot_emp) FILTER (h_mean IS NULL), 0)::BIGINT AS emp_without_wage,
    emp_with_wage / nullif(sum(tot_emp), 0) AS covered_share
FROM detailed_wages
GROUP BY t
