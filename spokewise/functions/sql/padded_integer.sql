-- Digits with an optional sign and outer spaces that fit 32 bits.
CASE WHEN regexp_full_match($1, ' *[+-]?[0-9]+ *') THEN try_cast(trim($1) AS INTEGER) END
