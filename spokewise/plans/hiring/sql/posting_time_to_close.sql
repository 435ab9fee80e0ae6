WITH used AS (
    SELECT job_id, formatted_experience_level, closed_time::TIMESTAMP AS closed, TIMESTAMP '2025-03-08' AS until,
           min(listed_time::TIMESTAMP) OVER (PARTITION BY job_id) AS start
    FROM postings
    WHERE job_id IS NOT NULL AND listed_time::TIMESTAMP < until
), jobs AS (
    SELECT min(formatted_experience_level) AS level, min(closed) FILTER (closed >= start AND closed < until) AS closing,
           ((epoch_us(coalesce(closing, until)) - epoch_us(start)) // 86400000000)::INTEGER AS age_days
    FROM used GROUP BY job_id, start, until
), steps AS (
    SELECT level, age_days, (sum(count(*)) OVER (PARTITION BY level ORDER BY age_days DESC))::BIGINT AS at_risk_cnt,
           count(closing) AS closed_cnt, count(*) - count(closing) AS unclosed_cnt
    FROM jobs GROUP BY level, age_days
)
SELECT *, product(1 - closed_cnt / at_risk_cnt) OVER (PARTITION BY level ORDER BY age_days) AS open_share FROM steps
