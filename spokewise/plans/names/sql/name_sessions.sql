WITH spaced AS (
    SELECT name, evn_ts, evn_ts > lag(evn_ts) OVER (PARTITION BY name ORDER BY evn_ts) + INTERVAL 600 SECOND AS opens
    FROM ${person_events}
    WHERE name IS NOT NULL
)
SELECT name, min(evn_ts) AS first_ts, max(evn_ts) AS last_ts, count(*) AS count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY name ORDER BY evn_ts) AS session FROM spaced)
GROUP BY name, session
