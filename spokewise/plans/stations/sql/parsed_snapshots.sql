-- Every snapshot record with its fields and its number in arrival order.
SELECT partition_no, msg_offset, msg_ts::TIMESTAMP AS msg_ts, msg_value, value_text,
       row_number() OVER (ORDER BY msg_ts, partition_no, msg_offset) AS arrival_no,
       k ->> 'STT_ID' AS stt_id,
       ${whole_second(k ->> 'CRT_DTTM')} AS crt_dttm,
       v ->> 'STT_NM' AS stt_nm,
       ${padded_integer(v ->> 'TOT_RACK_CNT')} AS tot_rack_cnt,
       ${padded_integer(v ->> 'TOT_PRK_CNT')} AS tot_prk_cnt,
       v ->> 'STT_LTTD' AS stt_lttd,
       v ->> 'STT_LGTD' AS stt_lgtd
FROM (
    SELECT *, ${json_fields(key_text)} AS k, ${json_fields(value_text)} AS v
    FROM (SELECT *, ${utf8_text(msg_key)} AS key_text, ${utf8_text(msg_value)} AS value_text FROM station_snapshots)
)
