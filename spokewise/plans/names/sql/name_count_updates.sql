SELECT batch_hour, name, sum(count(*)) OVER (PARTITION BY name ORDER BY batch_hour)::BIGINT AS count
FROM (SELECT date_trunc('hour', msg_ts) AS batch_hour, name FROM ${name_occurrences})
GROUP BY batch_hour, name
