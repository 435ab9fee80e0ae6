SELECT stt_id, arg_max(lat, crt_dttm) AS lat, arg_max(lon, crt_dttm) AS lon FROM ${placed_readings} GROUP BY stt_id
