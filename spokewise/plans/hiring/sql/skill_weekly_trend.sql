WITH jobs AS (
    SELECT job_id, date_trunc('week', min(listed_time)::TIMESTAMP)::DATE AS week_start
    FROM postings
    WHERE job_id IS NOT NULL AND listed_time IS NOT NULL
    GROUP BY job_id
), demand AS (
    SELECT week_start, skill_abr, count(DISTINCT job_id) AS job_cnt
    FROM jobs JOIN job_skills USING (job_id)
    WHERE skill_abr IS NOT NULL
    GROUP BY ALL
)
SELECT now.*, now.job_cnt / (SELECT count(*) FROM jobs WHERE jobs.week_start = now.week_start) AS job_share,
       coalesce(prev.job_cnt, 0) AS prev_job_cnt
FROM demand now LEFT JOIN demand prev ON prev.skill_abr = now.skill_abr AND prev.week_start = now.week_start - 7
