SELECT partition_no, msg_offset,
       CASE WHEN crt_dttm IS NULL THEN 'bad_tick'
            WHEN crt_dttm < max(crt_dttm) OVER (ORDER BY arrival_no) THEN 'late'
            WHEN stt_id IS NULL THEN 'no_station' END AS reason,
       stt_id, crt_dttm
FROM ${parsed_snapshots}
QUALIFY reason IS NOT NULL
