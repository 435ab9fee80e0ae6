SELECT topic, partition_no, msg_offset, msg_ts::TIMESTAMP AS msg_ts,
       ${utf8_text(msg_key)} AS key, ${utf8_text(msg_value)} AS value
FROM person_messages
