-- Every increment record with its fields.
SELECT partition_no, msg_offset, msg_ts::TIMESTAMP AS msg_ts, v ->> 'STT_ID' AS stt_id, v ->> 'BASE_DT' AS base_dt,
       ${padded_integer(v ->> 'RENT_CNT')} AS rent_cnt,
       ${padded_integer(v ->> 'RETURN_CNT')} AS return_cnt
FROM (SELECT *, ${json_fields(text)} AS v FROM (SELECT *, ${utf8_text(msg_value)} AS text FROM station_deltas))
