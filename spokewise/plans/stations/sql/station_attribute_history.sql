WITH changes AS (
    SELECT *, [stt_nm, tot_rack_cnt::VARCHAR, stt_lttd, stt_lgtd] AS attributes
    FROM ${station_readings}
    WHERE list_count(attributes) = 4
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY stt_id ORDER BY crt_dttm)
)
SELECT stt_id, row_number() OVER series AS version_no, crt_dttm AS valid_from, lead(crt_dttm) OVER series AS valid_to,
       stt_nm, tot_rack_cnt, stt_lttd, stt_lgtd
FROM changes
WINDOW series AS (PARTITION BY stt_id ORDER BY crt_dttm)
