WITH marked AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, evn_ts) + INTERVAL 5 MINUTE AS window_end,
           max(evn_ts) OVER earlier AS high_mark
    FROM ${person_events}
    WINDOW earlier AS (ORDER BY msg_ts, partition_no, msg_offset GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT delay_minutes, (SELECT count(*) FROM marked) AS event_cnt, count(window_end) AS late_cnt,
       count(DISTINCT window_end) AS window_cnt
FROM (SELECT unnest([0, 5, 15, 30, 60, 120, 240, 1440]) AS delay_minutes)
LEFT JOIN marked ON window_end <= high_mark - to_minutes(delay_minutes)
GROUP BY delay_minutes
