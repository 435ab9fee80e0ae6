-- The haversine distance between every two placed stations.
WITH places AS (SELECT stt_id, radians(lat::DOUBLE) AS phi, radians(lon::DOUBLE) AS lam FROM ${station_positions})
SELECT a.stt_id, b.stt_id AS near_stt_id,
       2 * 6371000 * asin(sqrt(least(1,
           pow(sin((b.phi - a.phi) / 2), 2) + cos(a.phi) * cos(b.phi) * pow(sin((b.lam - a.lam) / 2), 2)
       ))) AS distance_m
FROM places a JOIN places b ON a.stt_id <> b.stt_id
