SELECT * REPLACE (msg_ts::TIMESTAMP AS msg_ts)
FROM (
    SELECT 'station_snapshots' AS log_name, * FROM station_snapshots
    UNION ALL SELECT 'station_deltas', * FROM station_deltas
    UNION ALL SELECT 'person_messages', * FROM person_messages
    UNION ALL SELECT 'name_messages', * FROM name_messages
    UNION ALL SELECT 'timed_name_messages', * FROM timed_name_messages
    UNION ALL SELECT 'timed_person_messages', * FROM timed_person_messages
)
