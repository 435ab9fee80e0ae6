WITH inferred AS (
    SELECT stt_id, strftime(crt_dttm, '%Y-%m-%d') AS base_dt,
           sum(rent_cnt)::BIGINT AS flow_rent_cnt, sum(return_cnt)::BIGINT AS flow_return_cnt
    FROM ${station_flow}
    GROUP BY ALL
), reported AS (
    SELECT stt_id, base_dt, rent_cnt AS reported_rent_cnt, return_cnt AS reported_return_cnt
    FROM ${station_running_totals}
    WHERE stt_id IS NOT NULL AND base_dt IS NOT NULL
)
SELECT *, (reported_rent_cnt - reported_return_cnt) - (flow_rent_cnt - flow_return_cnt) AS net_gap,
       CASE WHEN reported_rent_cnt IS NULL THEN 'flow_only' WHEN flow_rent_cnt IS NULL THEN 'reported_only'
            WHEN net_gap = 0 THEN 'balanced' ELSE 'unbalanced' END AS status
FROM inferred FULL JOIN reported USING (stt_id, base_dt)
