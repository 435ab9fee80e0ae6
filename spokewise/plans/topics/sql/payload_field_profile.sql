WITH payloads AS (
    SELECT log_name, msg_ts, text, ${json_fields(text)} AS v
    FROM (SELECT *, ${utf8_text(msg_value)} AS text FROM ${all_logs})
), observations AS (
    SELECT log_name, msg_ts, field_name,
           CASE json_type(v, '/' || replace(replace(field_name, '~', '~0'), '/', '~1'))
               WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
               WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type
    FROM (SELECT *, unnest(list_distinct(json_keys(v))) AS field_name FROM payloads)
    UNION ALL
    SELECT log_name, msg_ts, NULL, CASE WHEN text IS NULL THEN 'absent' ELSE 'unreadable' END
    FROM payloads WHERE v IS NULL
)
SELECT log_name, field_name, json_type, count(*) AS record_cnt, min(msg_ts) AS first_seen, max(msg_ts) AS last_seen
FROM observations
GROUP BY ALL
