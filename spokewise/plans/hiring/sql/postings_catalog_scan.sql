SELECT * REPLACE (
    original_listed_time::TIMESTAMP AS original_listed_time,
    closed_time::TIMESTAMP AS closed_time,
    listed_time::TIMESTAMP AS listed_time
)
FROM postings
