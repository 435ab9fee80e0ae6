WITH lists AS (
    SELECT *, ${json_fields(text)} -> '$.PERSON[*]' AS persons
    FROM (SELECT *, ${utf8_text(msg_value)} AS text FROM timed_person_messages)
)
SELECT msg_ts::TIMESTAMP AS msg_ts, partition_no, msg_offset, (place - 1)::INTEGER AS element_no,
       person ->> 'NAME' AS name, ${event_time(person ->> 'EVN_TS')} AS evn_ts
FROM (SELECT *, unnest(persons) AS person, generate_subscripts(persons, 1) AS place FROM lists)
WHERE evn_ts IS NOT NULL
