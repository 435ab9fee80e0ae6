-- Bytes as text. Where they are invalid, each longest start of a character becomes U+FFFD.
CASE WHEN $1 IS NOT NULL THEN coalesce(
    try(decode($1)),
    array_to_string(list_transform(
        regexp_extract_all(hex($1),
            '(C[2-9A-F]|D.)([89AB].)?'
            || '|(E0[AB].|ED[89].|E[1-9A-CEF][89AB].)([89AB].)?'
            || '|(F0[9AB].|F[1-3][89AB].|F48.)([89AB].){0,2}|..'),
        lambda unit: coalesce(try(decode(unhex(unit))), chr(65533))), ''))
END
