WITH tags AS (
    SELECT *, count(*) OVER (PARTITION BY skill_abr) AS jobs
    FROM (SELECT DISTINCT job_id, skill_abr FROM job_skills WHERE job_id IS NOT NULL AND skill_abr IS NOT NULL)
)
SELECT a.skill_abr AS skill_a, b.skill_abr AS skill_b, count(*) AS job_cnt,
       count(*) * (SELECT count(DISTINCT job_id) FROM tags) / (a.jobs * b.jobs) AS lift,
       count(*) / (a.jobs + b.jobs - count(*)) AS jaccard
FROM tags a JOIN tags b ON a.job_id = b.job_id AND a.skill_abr < b.skill_abr
GROUP BY a.skill_abr, b.skill_abr, a.jobs, b.jobs
