-- The published messages. The argument says whether warm-up ticks are among them.
WITH snapshots AS ${timely_snapshots}
SELECT json_object('stt_id', stt_id, 'ymd', ymd, 'hh', hh)::VARCHAR AS msg_key,
       json_object('rent_cnt', rent_cnt, 'return_cnt', return_cnt, 'lst_prk_cnt', lst_prk_cnt,
                   'stt_lttd', stt_lttd, 'stt_lgtd', stt_lgtd,
                   'crt_dttm', strftime(crt_dttm, '%Y-%m-%dT%H:%M:%S.000Z'))::VARCHAR AS msg_value
FROM ${measured_flow(tot_rack_cnt)}
WHERE (rent_cnt > 0 OR return_cnt > 0) AND ($1 OR NOT is_warmup)
