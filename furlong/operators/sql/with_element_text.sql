-- The rows of `listed` with their element as compact JSON. Spark writes a character beyond the
-- basic plane as two escapes, and so does this.
SELECT *, if(
    regexp_matches(element, '[\x{10000}-\x{10FFFF}]'),
    array_to_string(list_transform(string_split(element, ''), lambda letter: if(
        unicode(letter) < 65536,
        letter,
        printf('\u%X\u%X', 55232 + unicode(letter) // 1024, 56320 + unicode(letter) % 1024)
    )), ''),
    element::VARCHAR
) AS element_text
FROM listed
