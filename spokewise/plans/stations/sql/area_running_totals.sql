SELECT floor(lat * 100)::INTEGER AS lat_cell, floor(lon * 100)::INTEGER AS lon_cell, base_dt, count(*) AS record_cnt,
       coalesce(sum(rent_cnt), 0)::BIGINT AS rent_cnt, coalesce(sum(return_cnt), 0)::BIGINT AS return_cnt
FROM ${parsed_deltas} LEFT JOIN ${station_positions} USING (stt_id)
WHERE base_dt IS NOT NULL
GROUP BY ALL
