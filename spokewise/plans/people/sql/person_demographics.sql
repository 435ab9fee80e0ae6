SELECT country, city, count(*) AS person_cnt, count(years) AS aged_cnt,
       avg(years) AS mean_age, median(years) AS median_age
FROM (SELECT *, CASE WHEN age BETWEEN 0 AND 120 THEN age END AS years FROM ${parsed_persons})
GROUP BY country, city
