WITH intervals AS (
    SELECT stt_id, ymd, hh, greatest(tot_prk_cnt, 0) AS bikes, lag(greatest(tot_prk_cnt, 0)) OVER series AS earlier,
           date_diff('second', lag(crt_dttm) OVER series, crt_dttm) AS seconds
    FROM ${station_readings}
    WHERE tot_prk_cnt IS NOT NULL
    WINDOW series AS (PARTITION BY stt_id ORDER BY crt_dttm)
    QUALIFY seconds <= 600
), rates AS (
    SELECT stt_id, hh, 3600 * sum(greatest(earlier - bikes, 0)) / sum(seconds) AS hourly_rate
    FROM intervals WHERE earlier > 0 GROUP BY ALL
)
SELECT stt_id, ymd, hh, sum(seconds)::BIGINT AS empty_seconds, hourly_rate, hourly_rate * sum(seconds) / 3600 AS lost_rents
FROM intervals LEFT JOIN rates USING (stt_id, hh)
WHERE earlier = 0
GROUP BY stt_id, ymd, hh, hourly_rate
