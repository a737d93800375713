WITH earlier AS (
    SELECT posting_id, avg(DISTINCT pred_1) AS wage_1 FROM estimates_1 WHERE pred_1 IS NOT NULL
    GROUP BY ALL
),
later AS (
    SELECT posting_id, avg(DISTINCT pred_2) AS wage_2 FROM estimates_2 WHERE pred_2 IS NOT NULL
    GROUP BY ALL
)
SELECT posting_id, wage_2 AS pred_wage, wage_1 AS previous_wage,
    if(wage_1 IS NULL, 'inserted', 'updated') AS outcome
FROM later LEFT JOIN earlier USING (posting_id)
UNION ALL
SELECT posting_id, wage_1, NULL, 'kept' FROM earlier ANTI JOIN later USING (posting_id)
