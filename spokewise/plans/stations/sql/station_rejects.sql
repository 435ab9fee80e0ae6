SELECT partition_no, msg_offset,
       CASE WHEN crt_dttm IS NULL THEN 'bad_tick'
            WHEN stt_id IS NULL THEN 'no_station'
            WHEN row_number() OVER copies = 1 THEN NULL
            WHEN msg_value IS NOT DISTINCT FROM first_value(msg_value) OVER copies THEN 'repeat'
            ELSE 'conflict' END AS reason,
       stt_id, crt_dttm
FROM ${parsed_snapshots}
WINDOW copies AS (PARTITION BY stt_id, crt_dttm ORDER BY arrival_no)
QUALIFY reason IS NOT NULL
