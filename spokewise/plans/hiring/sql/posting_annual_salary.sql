SELECT job_id, pay_period, currency,
       CASE WHEN amount > 0 THEN amount END
           * CASE upper(pay_period)
                 WHEN 'HOURLY' THEN 2080 WHEN 'WEEKLY' THEN 52 WHEN 'MONTHLY' THEN 12 WHEN 'YEARLY' THEN 1
             END AS annual_salary
FROM (SELECT *, coalesce(med_salary, (min_salary::HUGEINT + max_salary) / 2) AS amount FROM postings)
