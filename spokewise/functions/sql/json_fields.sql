-- A text as JSON, if it is one well-formed object.
CASE WHEN json_type(try_cast($1 AS JSON)) = 'OBJECT' THEN try_cast($1 AS JSON) END
