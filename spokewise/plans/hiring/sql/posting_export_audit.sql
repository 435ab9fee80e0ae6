WITH columns AS (SELECT column_name, column_type, row_number() OVER () AS place FROM (DESCRIBE postings)),
fields AS (
    SELECT file_name, column_name, column_type, f[place] AS text
    FROM (SELECT file_name, ${csv_fields(csv_text)} AS f FROM posting_csv WHERE record_no > 0), columns
)
SELECT file_name, column_name, count(*) AS record_cnt, count(*) - count(text) AS empty_cnt,
       count(text) FILTER (
           (column_type = 'BIGINT' AND ${plain_integer(text)} IS NULL)
           OR (column_type ^@ 'TIMESTAMP' AND ${whole_second(text)} IS NULL)
       ) AS unreadable_cnt
FROM fields
GROUP BY file_name, column_name
