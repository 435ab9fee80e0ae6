SELECT log_name, partition_no, msg_offset + 1 AS first_missing, lead(msg_offset) OVER log - 1 AS last_missing,
       lead(msg_offset) OVER log - msg_offset - 1 AS missing_cnt, msg_ts AS before_ts, lead(msg_ts) OVER log AS after_ts
FROM ${all_logs}
WINDOW log AS (PARTITION BY log_name, partition_no ORDER BY msg_offset)
QUALIFY missing_cnt > 0
