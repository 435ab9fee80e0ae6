WITH accepted AS (
    SELECT stt_id, crt_dttm, tot_prk_cnt
    FROM ${parsed_snapshots}
    WHERE stt_id IS NOT NULL AND crt_dttm IS NOT NULL AND tot_prk_cnt IS NOT NULL
    WINDOW earlier AS (PARTITION BY stt_id ORDER BY arrival_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY coalesce(crt_dttm > max(crt_dttm) OVER earlier, true)
), runs AS (
    SELECT stt_id, list(crt_dttm ORDER BY crt_dttm) FILTER (tot_prk_cnt <= 0) AS empties,
           max(crt_dttm) FILTER (tot_prk_cnt > 0) AS refilled
    FROM (
        SELECT *, count(*) FILTER (tot_prk_cnt > 0) OVER (PARTITION BY stt_id ORDER BY crt_dttm DESC) AS run
        FROM accepted
    )
    GROUP BY stt_id, run
    HAVING len(empties) >= 3
)
SELECT stt_id, empties[3] AS crt_dttm, 'empty' AS alert, empties[1] AS empty_since FROM runs
UNION ALL
SELECT stt_id, refilled, 'recovered', empties[1] FROM runs WHERE refilled IS NOT NULL
