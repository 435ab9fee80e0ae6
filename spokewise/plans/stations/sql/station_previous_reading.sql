WITH readings AS ${station_readings}
SELECT now.stt_id, now.crt_dttm, now.tot_prk_cnt, prev.tot_prk_cnt AS prev_prk_cnt, prev.crt_dttm AS prev_dttm
FROM readings now
ASOF LEFT JOIN (SELECT * FROM readings WHERE tot_prk_cnt IS NOT NULL) prev
    ON now.stt_id = prev.stt_id AND now.crt_dttm > prev.crt_dttm
