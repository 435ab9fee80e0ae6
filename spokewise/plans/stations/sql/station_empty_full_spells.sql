WITH states AS (
    SELECT stt_id, crt_dttm,
           CASE WHEN tot_prk_cnt <= 0 THEN 'empty' WHEN tot_rack_cnt BETWEEN 1 AND tot_prk_cnt THEN 'full' END AS status
    FROM ${station_readings}
    WHERE tot_prk_cnt IS NOT NULL
), linked AS (
    SELECT *, status = lag(status) OVER series
              AND crt_dttm <= lag(crt_dttm) OVER series + INTERVAL 600 SECOND AS goes_on
    FROM states
    WINDOW series AS (PARTITION BY stt_id ORDER BY crt_dttm)
), numbered AS (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY stt_id ORDER BY crt_dttm) AS spell FROM linked
)
SELECT stt_id, min(crt_dttm) AS first_dttm, max(crt_dttm) AS last_dttm, status, count(*) AS reading_cnt
FROM numbered
WHERE status IS NOT NULL
GROUP BY stt_id, spell, status
