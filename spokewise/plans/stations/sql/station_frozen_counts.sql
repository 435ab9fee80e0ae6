WITH linked AS (
    SELECT *, tot_prk_cnt = lag(tot_prk_cnt) OVER series
              AND crt_dttm <= lag(crt_dttm) OVER series + INTERVAL 1 HOUR AS goes_on
    FROM ${station_readings}
    WHERE tot_prk_cnt IS NOT NULL
    WINDOW series AS (PARTITION BY stt_id ORDER BY crt_dttm)
)
SELECT stt_id, min(crt_dttm) AS first_dttm, max(crt_dttm) AS last_dttm, tot_prk_cnt, count(*) AS reading_cnt
FROM (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY stt_id ORDER BY crt_dttm) AS stretch FROM linked
)
GROUP BY stt_id, stretch, tot_prk_cnt
HAVING tot_prk_cnt > 0 AND last_dttm >= first_dttm + INTERVAL 8 HOUR
