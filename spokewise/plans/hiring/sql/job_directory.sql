WITH listings AS (
    SELECT DISTINCT ON (job_id) * FROM postings WHERE job_id IS NOT NULL
    ORDER BY listed_time DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST
), employers AS (
    SELECT DISTINCT ON (company_id) * FROM companies ORDER BY COLUMNS(*) DESC NULLS LAST
)
SELECT job_id, title, location, work_type, listed_time::TIMESTAMP AS listed_time, l.company_id,
       name AS employer_name, company_size, country, state,
       coalesce((SELECT list(DISTINCT skill_abr ORDER BY skill_abr) FROM job_skills s
                 WHERE s.job_id = l.job_id AND skill_abr IS NOT NULL), []) AS skills
FROM listings l LEFT JOIN employers e ON e.company_id = l.company_id::VARCHAR
