WITH holds AS (
    SELECT stt_id, tot_prk_cnt, crt_dttm AS since, date_trunc('day', crt_dttm) + INTERVAL 1 DAY AS midnight,
           least(lead(crt_dttm) OVER (PARTITION BY stt_id ORDER BY crt_dttm), crt_dttm + INTERVAL 600 SECOND) AS until
    FROM ${station_readings}
    WHERE tot_prk_cnt IS NOT NULL
), pieces AS (
    SELECT stt_id, tot_prk_cnt, since::DATE AS base_day, date_diff('second', since, least(until, midnight)) AS held
    FROM holds
    UNION ALL
    SELECT stt_id, tot_prk_cnt, midnight::DATE, date_diff('second', midnight, until) FROM holds WHERE until > midnight
)
SELECT stt_id, base_day, sum(held)::BIGINT AS covered_seconds,
       coalesce(sum(held) FILTER (tot_prk_cnt <= 0), 0)::BIGINT AS empty_seconds,
       sum(held * tot_prk_cnt) / sum(held) AS mean_parked
FROM pieces
GROUP BY stt_id, base_day
