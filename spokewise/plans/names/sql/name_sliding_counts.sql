SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, name, count(*) AS count
FROM (
    SELECT time_bucket(INTERVAL 5 MINUTE, evn_ts) - to_minutes(unnest([0, 5, 10])) AS window_start, name
    FROM ${timed_names}
)
GROUP BY window_start, name
