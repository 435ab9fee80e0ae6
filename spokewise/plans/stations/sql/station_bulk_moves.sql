WITH snapshots AS ${parsed_snapshots}, flow AS (
    SELECT *, lag(CASE WHEN lst_prk_cnt IS NOT NULL THEN crt_dttm END IGNORE NULLS) OVER series AS measured_from
    FROM ${measured_flow(NULL)} JOIN ${segmented_ticks} USING (crt_dttm)
    WINDOW series AS (PARTITION BY stt_id, segment_no ORDER BY crt_dttm)
), jumps AS (
    SELECT *, CASE WHEN greatest(rent_cnt, return_cnt) >= 5 AND crt_dttm <= measured_from + INTERVAL 600 SECOND
                   THEN return_cnt - rent_cnt ELSE 0 END AS jump_cnt
    FROM flow
)
SELECT stt_id, crt_dttm,
       CASE WHEN jump_cnt = 0 THEN 'rider'
            WHEN -sign(jump_cnt) IN (sign(lag(jump_cnt) OVER alike), sign(lead(jump_cnt) OVER alike)) THEN 'glitch'
            WHEN jump_cnt < 0 THEN 'pickup' ELSE 'delivery' END AS kind,
       CASE WHEN jump_cnt = 0 THEN rent_cnt ELSE 0 END AS rider_rent_cnt,
       CASE WHEN jump_cnt = 0 THEN return_cnt ELSE 0 END AS rider_return_cnt, jump_cnt
FROM jumps
WHERE NOT is_warmup
WINDOW alike AS (PARTITION BY stt_id, segment_no, lst_prk_cnt IS NULL ORDER BY crt_dttm)
