SELECT stt_id, ymd, hh, count(*) AS reading_cnt,
       sum(rent_cnt)::BIGINT AS rent_cnt, sum(return_cnt)::BIGINT AS return_cnt,
       arg_max(lst_prk_cnt, crt_dttm) AS lst_prk_cnt
FROM ${station_flow}
GROUP BY stt_id, ymd, hh
