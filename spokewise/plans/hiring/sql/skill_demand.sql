SELECT skill_abr, count(*) AS cnt_job_id
FROM postings JOIN job_skills USING (job_id)
WHERE upper(work_type) IN ('FULL-TIME', 'FULL_TIME')
GROUP BY skill_abr
ORDER BY cnt_job_id DESC
