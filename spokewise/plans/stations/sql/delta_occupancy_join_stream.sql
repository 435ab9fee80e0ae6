SELECT d.partition_no, d.msg_offset, d.stt_id, d.rent_cnt, d.return_cnt, s.crt_dttm, s.tot_prk_cnt
FROM (SELECT * FROM ${parsed_deltas} WHERE stt_id IS NOT NULL) d
LEFT JOIN (SELECT * FROM ${parsed_snapshots} WHERE tot_prk_cnt IS NOT NULL) s
    ON s.stt_id = d.stt_id AND s.msg_ts <= d.msg_ts AND s.crt_dttm >= d.msg_ts - INTERVAL 600 SECOND
QUALIFY row_number() OVER (PARTITION BY d.partition_no, d.msg_offset ORDER BY s.crt_dttm DESC, s.arrival_no) = 1
