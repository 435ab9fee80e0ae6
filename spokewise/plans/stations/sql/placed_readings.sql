-- The readings that have a position.
SELECT *, try_cast(stt_lttd AS DECIMAL(30, 20)) AS lat, try_cast(stt_lgtd AS DECIMAL(30, 20)) AS lon
FROM ${station_readings}
WHERE regexp_full_match(stt_lttd, '-?\d+(\.\d+)?') AND regexp_full_match(stt_lgtd, '-?\d+(\.\d+)?')
  AND abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
