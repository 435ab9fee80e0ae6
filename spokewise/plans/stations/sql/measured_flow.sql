-- The flow of the relation `snapshots`. The argument stands in for a missing earlier count.
WITH kept AS (
    SELECT * FROM snapshots JOIN ${segmented_ticks} USING (crt_dttm)
    WHERE stt_id IS NOT NULL
    QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY stt_id, crt_dttm)
), compared AS (
    SELECT *, coalesce(lag(tot_prk_cnt IGNORE NULLS) OVER series, $1)::BIGINT - tot_prk_cnt AS fall,
           crt_dttm = min(crt_dttm) OVER (PARTITION BY segment_no) AS is_warmup
    FROM kept
    WINDOW series AS (PARTITION BY stt_id, segment_no ORDER BY crt_dttm)
)
SELECT stt_id, stt_nm,
       (CASE WHEN fall BETWEEN 1 AND 2147483647 THEN fall ELSE 0 END)::INTEGER AS rent_cnt,
       (CASE WHEN -fall BETWEEN 1 AND 2147483647 THEN -fall ELSE 0 END)::INTEGER AS return_cnt,
       tot_prk_cnt AS lst_prk_cnt, stt_lttd, stt_lgtd, crt_dttm,
       strftime(crt_dttm, '%Y%m%d') AS ymd, strftime(crt_dttm, '%H') AS hh, is_warmup
FROM compared
