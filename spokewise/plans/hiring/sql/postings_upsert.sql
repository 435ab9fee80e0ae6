-- The stored row is layer 0, and arg_max passes over null values.
WITH layers AS (
    (SELECT DISTINCT ON (job_id) *, 0 AS layer FROM ${postings_catalog_scan}
     ORDER BY listed_time DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST)
    UNION ALL
    SELECT * EXCLUDE (file_name, record_no), row_number() OVER (ORDER BY file_name, record_no) FROM ${exported_postings}
)
SELECT job_id, arg_max(COLUMNS(* EXCLUDE (job_id, layer)), layer)
FROM layers
WHERE job_id IS NOT NULL
GROUP BY job_id
