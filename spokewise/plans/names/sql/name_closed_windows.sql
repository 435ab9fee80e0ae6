SELECT * FROM ${name_watermarked_counts}
WHERE window_end <= (SELECT max(evn_ts) FROM ${person_events}) - INTERVAL 1 HOUR
