SELECT country, state,
       row_number() OVER place::INTEGER AS rank_no,
       skill_abr, count(DISTINCT job_id) AS job_cnt
FROM postings p JOIN job_skills USING (job_id) JOIN companies c ON c.company_id = p.company_id::VARCHAR
WHERE skill_abr IS NOT NULL AND country IS NOT NULL
GROUP BY country, state, skill_abr
WINDOW place AS (PARTITION BY country, state ORDER BY count(DISTINCT job_id) DESC, skill_abr)
QUALIFY rank_no <= 5
