SELECT *, coalesce(sum(count) OVER prior_hour, 0)::BIGINT AS prior_cnt
FROM ${name_closed_windows}
WHERE name IS NOT NULL
WINDOW prior_hour AS (
    PARTITION BY name ORDER BY window_start RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 5 MINUTE PRECEDING
)
QUALIFY count >= 5 AND 12 * count >= 3 * prior_cnt
