WITH deltas AS ${parsed_deltas}
SELECT load_day, stt_id, base_dt,
       coalesce(sum(rent_cnt), 0)::BIGINT AS rent_cnt, coalesce(sum(return_cnt), 0)::BIGINT AS return_cnt
FROM (SELECT DISTINCT msg_ts::DATE AS load_day FROM deltas) JOIN deltas ON msg_ts::DATE <= load_day
WHERE stt_id IS NOT NULL OR base_dt IS NOT NULL
GROUP BY load_day, stt_id, base_dt
