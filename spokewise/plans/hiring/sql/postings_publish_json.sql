SELECT json_object('job_id', job_id, 'company_id', company_id)::VARCHAR AS msg_key,
       json_object('title', title, 'description', description, 'work_type', work_type, 'max_salary', max_salary,
                   'listed_time', strftime(listed_time::TIMESTAMP, '%Y-%m-%dT%H:%M:%S.%gZ'))::VARCHAR AS msg_value
FROM postings
