-- Grows every frequent set by one later skill at a time.
WITH RECURSIVE tags AS (
    SELECT DISTINCT job_id, skill_abr FROM job_skills WHERE job_id IS NOT NULL AND skill_abr IS NOT NULL
), bundles(skills, job_id) AS (
    SELECT DISTINCT []::VARCHAR[], job_id FROM tags
    UNION ALL
    SELECT list_append(skills, skill_abr), job_id
    FROM bundles JOIN tags USING (job_id)
    WHERE len(skills) = 0 OR skill_abr > skills[-1]
    QUALIFY count(*) OVER (PARTITION BY skills, skill_abr)
        >= greatest(5, (SELECT count(DISTINCT job_id) FROM tags) / 200)
)
SELECT skills, len(skills)::INTEGER AS skill_cnt, count(*) AS job_cnt FROM bundles WHERE len(skills) > 0 GROUP BY skills
