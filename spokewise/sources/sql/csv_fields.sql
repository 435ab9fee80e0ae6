-- The fields of one CSV record, with null for an empty one.
list_transform(
    regexp_extract_all($1 || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda field: nullif(CASE WHEN field ^@ '"' THEN replace(field[2:-2], '""', '"') ELSE field END, ''))
