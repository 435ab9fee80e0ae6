-- The records before which no later tick had arrived.
SELECT * FROM ${parsed_snapshots}
QUALIFY crt_dttm = max(crt_dttm) OVER (ORDER BY arrival_no)
