WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM ${station_distances} WHERE distance_m <= 500),
reached(origin, stt_id) AS (
    SELECT stt_id, stt_id FROM ${station_positions}
    UNION
    SELECT origin, near_stt_id FROM reached JOIN links USING (stt_id)
)
SELECT stt_id, min(origin) AS area_id, count(*) AS station_cnt FROM reached GROUP BY stt_id
