WITH snapshots AS ${parsed_snapshots}
SELECT segment_no, min(crt_dttm) AS first_tick, max(crt_dttm) AS last_tick, count(*) AS tick_cnt,
       max(gap) FILTER (gap > 600) AS gap_seconds, min(crt_dttm) FILTER (keyed) AS warmup_tick
FROM ${segmented_ticks}
GROUP BY segment_no
