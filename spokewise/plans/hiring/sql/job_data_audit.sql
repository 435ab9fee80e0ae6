SELECT 'postings' AS table_name, count(*) AS row_cnt, count(*) - count(job_id) AS null_key_cnt,
       count(job_id) - count(DISTINCT job_id) AS repeated_key_cnt,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM postings)) AS repeated_row_cnt,
       (SELECT count(p.company_id)
        FROM postings p ANTI JOIN companies c ON c.company_id = p.company_id::VARCHAR) AS dangling_cnt
FROM postings
UNION ALL
SELECT 'job_skills', count(*), count(*) - count(job_id || ' ' || skill_abr),
       count(job_id || ' ' || skill_abr) - count(DISTINCT job_id || ' ' || skill_abr),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM job_skills)),
       (SELECT count(job_id) FROM job_skills ANTI JOIN postings USING (job_id))
FROM job_skills
UNION ALL
SELECT 'companies', count(*), count(*) - count(company_id), count(company_id) - count(DISTINCT company_id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM companies)), 0
FROM companies
