SELECT soc6, t,
    row_number() OVER (PARTITION BY soc6, t ORDER BY count(*) DESC, skill)::INTEGER AS place,
    skill, count(*) AS n
FROM civilian_ads JOIN skill_rows USING (ym, posting_id)
GROUP BY soc6, t, skill
QUALIFY place <= 5
