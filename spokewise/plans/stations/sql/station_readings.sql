SELECT stt_id, crt_dttm, stt_nm, tot_rack_cnt, tot_prk_cnt, stt_lttd, stt_lgtd,
       strftime(crt_dttm, '%Y%m%d') AS ymd, strftime(crt_dttm, '%H') AS hh
FROM ${parsed_snapshots}
WHERE stt_id IS NOT NULL AND crt_dttm IS NOT NULL
QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY stt_id, crt_dttm)
