WITH logs AS ${all_logs},
sizes AS (
    SELECT log_name, partition_no, count(*) AS record_cnt,
           sum(coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0))::BIGINT AS payload_bytes
    FROM logs
    GROUP BY ALL
), busiest AS (
    SELECT DISTINCT ON (log_name, partition_no) log_name, partition_no, msg_key, count(*) AS top_key_cnt
    FROM logs
    WHERE msg_key IS NOT NULL
    GROUP BY ALL
    ORDER BY top_key_cnt DESC, msg_key
)
SELECT sizes.*, record_cnt / avg(record_cnt) OVER (PARTITION BY log_name) AS load_factor,
       ${utf8_text(msg_key)} AS top_key, top_key_cnt
FROM sizes LEFT JOIN busiest USING (log_name, partition_no)
