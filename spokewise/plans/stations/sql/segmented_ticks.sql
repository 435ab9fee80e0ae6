-- The distinct ticks of the relation `snapshots`, numbered by segment.
SELECT *, count(*) FILTER (gap IS NULL OR gap > 600) OVER (ORDER BY crt_dttm) AS segment_no
FROM (
    SELECT crt_dttm, count(stt_id) > 0 AS keyed,
           date_diff('second', lag(crt_dttm) OVER (ORDER BY crt_dttm), crt_dttm) AS gap
    FROM snapshots
    WHERE crt_dttm IS NOT NULL
    GROUP BY crt_dttm
)
