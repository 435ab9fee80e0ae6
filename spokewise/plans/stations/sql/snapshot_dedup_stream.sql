SELECT stt_id, crt_dttm, partition_no, msg_offset, value_text AS value
FROM ${parsed_snapshots}
WHERE stt_id IS NOT NULL AND msg_ts <= crt_dttm + INTERVAL 3600 SECOND
QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY stt_id, crt_dttm)
