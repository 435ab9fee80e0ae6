SELECT name, count(*) AS count FROM ${name_occurrences} GROUP BY name
