WITH snapshots AS ${parsed_snapshots},
ticks AS ${segmented_ticks},
holds AS (
    SELECT segment_no, tot_prk_cnt, crt_dttm AS since,
           lead(crt_dttm, 1, 'infinity') OVER (PARTITION BY stt_id ORDER BY crt_dttm) AS until
    FROM ${station_readings} JOIN ticks USING (crt_dttm)
    WHERE tot_prk_cnt IS NOT NULL
)
SELECT crt_dttm, count(tot_prk_cnt) AS station_cnt, coalesce(sum(tot_prk_cnt), 0)::BIGINT AS parked_cnt,
       count(*) FILTER (tot_prk_cnt <= 0) AS empty_cnt
FROM ticks LEFT JOIN holds ON ticks.segment_no = holds.segment_no AND crt_dttm >= since AND crt_dttm < until
GROUP BY crt_dttm
