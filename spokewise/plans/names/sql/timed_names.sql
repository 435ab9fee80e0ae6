SELECT ${event_time(v ->> 'EVN_TS')} AS evn_ts, unnest(v ->> '$.NAME[*]') AS name
FROM (SELECT ${json_fields(text)} AS v FROM (SELECT ${utf8_text(msg_value)} AS text FROM timed_name_messages))
WHERE evn_ts IS NOT NULL
