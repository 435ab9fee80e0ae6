WITH days AS (
    SELECT ymd, stt_id, sum(rent_cnt)::BIGINT AS rents, sum(return_cnt)::BIGINT AS backs, rents + backs AS moves
    FROM ${station_flow}
    GROUP BY ymd, stt_id
    HAVING moves > 0
)
SELECT ymd, row_number() OVER (PARTITION BY ymd ORDER BY moves DESC, stt_id)::INTEGER AS rank_no, stt_id,
       rents AS rent_cnt, backs AS return_cnt, moves / sum(moves) OVER (PARTITION BY ymd) AS move_share
FROM days
QUALIFY rank_no <= 10
