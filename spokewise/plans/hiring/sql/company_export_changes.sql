SELECT company_id,
       CASE WHEN NOT EXISTS (FROM companies c WHERE c.company_id = e.company_id) THEN 'new'
            WHEN EXISTS (
                FROM companies c
                WHERE c.company_id = e.company_id
                  AND c.name IS NOT DISTINCT FROM e.name AND c.state IS NOT DISTINCT FROM e.state
                  AND c.country IS NOT DISTINCT FROM e.country AND c.city IS NOT DISTINCT FROM e.city
            ) THEN 'same'
            ELSE 'changed' END AS status,
       name, state, country, city
FROM (SELECT DISTINCT ON (company_id) * FROM ${exported_companies} ORDER BY file_name DESC, record_no DESC) e
WHERE company_id IS NOT NULL
