-- arg_max passes over null values.
SELECT stt_id, max(crt_dttm) AS last_dttm, arg_max(stt_nm, crt_dttm) AS stt_nm,
       arg_max(tot_rack_cnt, crt_dttm) AS tot_rack_cnt, arg_max(tot_prk_cnt, crt_dttm) AS lst_prk_cnt,
       arg_max(stt_lttd, crt_dttm) AS stt_lttd, arg_max(stt_lgtd, crt_dttm) AS stt_lgtd
FROM ${station_readings}
GROUP BY stt_id
