-- The typed records of the postings export.
SELECT file_name, record_no, ${plain_integer(f[1])} AS job_id, f[2] AS company_name, f[3] AS title, f[4] AS description,
       ${plain_integer(f[5])} AS max_salary, f[6] AS pay_period, f[7] AS location, ${plain_integer(f[8])} AS company_id,
       ${plain_integer(f[9])} AS views, ${plain_integer(f[10])} AS med_salary, ${plain_integer(f[11])} AS min_salary,
       f[12] AS formatted_work_type, ${plain_integer(f[13])} AS applies, ${whole_second(f[14])} AS original_listed_time,
       f[15] AS remote_allowed, f[16] AS job_posting_url, f[17] AS application_url, f[18] AS application_type,
       f[19] AS expiry, ${whole_second(f[20])} AS closed_time, f[21] AS formatted_experience_level,
       f[22] AS skills_desc, ${whole_second(f[23])} AS listed_time, f[24] AS posting_domain,
       ${plain_integer(f[25])} AS sponsored, f[26] AS work_type, f[27] AS currency, f[28] AS compensation_type
FROM (SELECT *, ${csv_fields(csv_text)} AS f FROM posting_csv WHERE record_no > 0)
