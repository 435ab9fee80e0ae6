SELECT msg_ts::TIMESTAMP AS msg_ts, unnest(${json_fields(text)} ->> '$.NAME[*]') AS name
FROM (SELECT msg_ts, ${utf8_text(msg_value)} AS text FROM name_messages)
