-- The typed records of the company export.
SELECT file_name, record_no, f[1] AS company_id, f[2] AS name, f[3] AS description,
       try_cast(${plain_integer(f[4])} AS INTEGER) AS company_size,
       f[5] AS state, f[6] AS country, f[7] AS city, f[8] AS zip_code, f[9] AS address, f[10] AS url
FROM (SELECT *, ${csv_fields(csv_text)} AS f FROM company_csv WHERE record_no > 0)
