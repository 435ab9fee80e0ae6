WITH readings AS ${station_readings},
ticks AS (SELECT crt_dttm, row_number() OVER (ORDER BY crt_dttm) AS tick_no FROM readings GROUP BY crt_dttm),
expected AS (
    SELECT stt_id, crt_dttm, tick_no
    FROM (SELECT stt_id, min(crt_dttm) AS opened FROM readings GROUP BY stt_id) JOIN ticks ON crt_dttm > opened
), missed AS (
    SELECT *, tick_no - row_number() OVER (PARTITION BY stt_id ORDER BY tick_no) AS run
    FROM expected ANTI JOIN readings USING (stt_id, crt_dttm)
)
SELECT stt_id, min(crt_dttm) AS first_missed, max(crt_dttm) AS last_missed, count(*) AS missed_cnt,
       max(crt_dttm) = (SELECT max(crt_dttm) FROM ticks) AS ongoing
FROM missed
GROUP BY stt_id, run
HAVING count(*) >= 3
