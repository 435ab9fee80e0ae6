-- Every person record with its fields.
SELECT partition_no, msg_offset, value, v ->> 'name' AS name, v ->> '$.address.country' AS country,
       v ->> '$.address.city' AS city, ${padded_integer(v ->> 'age')} AS age, json_type(v, '$.age') AS age_type
FROM (SELECT *, ${json_fields(value)} AS v FROM (SELECT *, ${utf8_text(msg_value)} AS value FROM person_messages))
