-- An ISO-style instant with an optional fraction and zone.
CASE WHEN regexp_full_match($1, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
     THEN try_cast($1 AS TIMESTAMPTZ)::TIMESTAMP END
