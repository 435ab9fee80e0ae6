WITH snapshots AS ${timely_snapshots}
SELECT * EXCLUDE (is_warmup) FROM ${measured_flow(NULL)} WHERE NOT is_warmup
