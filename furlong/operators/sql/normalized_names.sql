-- Each distinct `spelling` in `spellings` as plain capitals and as a normalized horse name.
SELECT
    spelling,
    replace(replace(replace(
        regexp_replace(
            array_to_string(list_transform(
                string_split(upper(spelling), ''),
                lambda letter:
                    if(regexp_matches(letter, '\p{Latin}'), strip_accents(letter), letter)
            ), ''),
            '(\p{Latin})\p{Mn}+', '\1', 'g'
        ),
        'Œ', 'OE'), 'Æ', 'AE'), 'Ø', 'O'
    ) AS plain,
    array_to_string(list_transform(
        string_split(regexp_replace(plain, '[[:space:]]*\([^)]*\)', '', 'g'), '-'),
        lambda part: array_to_string(regexp_extract_all(part, '[^[:space:]]+'), ' ')
    ), '-') AS tidy,
    if(tidy <> '', tidy, 'UNKNOWN') AS normalized
FROM (SELECT DISTINCT spelling FROM spellings)
