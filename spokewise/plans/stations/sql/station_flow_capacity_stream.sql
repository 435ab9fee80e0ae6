WITH snapshots AS ${timely_snapshots}
SELECT * EXCLUDE (is_warmup) FROM ${measured_flow(tot_rack_cnt)} WHERE NOT is_warmup
