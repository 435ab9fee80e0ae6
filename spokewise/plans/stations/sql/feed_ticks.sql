SELECT crt_dttm, count(*) AS record_cnt, count(DISTINCT stt_id) AS station_cnt,
       min(msg_ts) AS first_arrival, max(msg_ts) AS last_arrival
FROM ${parsed_snapshots}
WHERE crt_dttm IS NOT NULL
GROUP BY crt_dttm
