WITH records AS (SELECT msg_ts::DATE AS batch_day, partition_no, crt_dttm FROM ${parsed_snapshots})
SELECT *
FROM (SELECT batch_day, partition_no, count(*) AS record_cnt FROM records GROUP BY ALL)
JOIN (
    SELECT batch_day, count(*) AS batch_record_cnt, count(DISTINCT partition_no) AS batch_partition_cnt,
           count(DISTINCT crt_dttm) AS batch_tick_cnt
    FROM records
    GROUP BY batch_day
) USING (batch_day)
