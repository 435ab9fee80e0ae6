SELECT topic, partition_no, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS next_offset,
       count(*) AS record_cnt, max(msg_ts) AS last_msg_ts
FROM ${all_logs}
GROUP BY topic, partition_no
