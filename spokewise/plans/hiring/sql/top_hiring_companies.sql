SELECT row_number() OVER (ORDER BY count(DISTINCT job_id) DESC, company_id)::INTEGER AS rank_no, company_id,
       (SELECT min(name) FROM companies c WHERE c.company_id = p.company_id::VARCHAR) AS name,
       count(DISTINCT job_id) AS job_cnt,
       count(DISTINCT job_id) FILTER (upper(work_type) IN ('FULL-TIME', 'FULL_TIME')) AS full_time_cnt
FROM postings p
WHERE company_id IS NOT NULL AND job_id IS NOT NULL
GROUP BY company_id
QUALIFY rank_no <= 20
