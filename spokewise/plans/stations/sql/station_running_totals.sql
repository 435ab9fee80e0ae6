SELECT stt_id, base_dt,
       coalesce(sum(rent_cnt), 0)::BIGINT AS rent_cnt, coalesce(sum(return_cnt), 0)::BIGINT AS return_cnt
FROM ${parsed_deltas}
WHERE stt_id IS NOT NULL OR base_dt IS NOT NULL
GROUP BY stt_id, base_dt
