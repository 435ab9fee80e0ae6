-- A time written exactly as yyyy-MM-dd HH:mm:ss.
CASE WHEN strftime(try_cast($1 AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = $1 AND length($1) = 19
     THEN try_cast($1 AS TIMESTAMP) END
