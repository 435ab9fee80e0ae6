WITH events AS (
    SELECT *, date_trunc('hour', msg_ts) AS batch, time_bucket(INTERVAL 5 MINUTE, evn_ts) AS window_start
    FROM ${person_events}
), cutoffs AS (
    SELECT batch, max(max(evn_ts)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
                  - INTERVAL 1 HOUR AS cutoff
    FROM (SELECT DISTINCT date_trunc('hour', msg_ts::TIMESTAMP) AS batch FROM timed_person_messages)
    LEFT JOIN events USING (batch)
    GROUP BY batch
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, name, count(*) AS count
FROM events JOIN cutoffs USING (batch)
WHERE cutoff IS NULL OR window_start + INTERVAL 5 MINUTE > cutoff
GROUP BY window_start, name
