SELECT stt_id,
       row_number() OVER (PARTITION BY stt_id ORDER BY round(distance_m * 1000), near_stt_id)::INTEGER AS rank_no,
       near_stt_id, distance_m
FROM ${station_distances}
WHERE distance_m <= 1000
QUALIFY rank_no <= 3
