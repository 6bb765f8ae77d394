-- Each element of each programme's race lists, with its meeting.
SELECT
    id, source_file, file_hash, ingested_at, file_day, meeting, element,
    (row_number() OVER (PARTITION BY source_file ORDER BY meeting_place, place))::INT AS element_num
FROM (
    SELECT *, unnest(races) AS element, generate_subscripts(races, 1) AS place
    FROM (
        SELECT *, json_extract(meeting, '$.courses[*]') AS races
        FROM (
            SELECT
                id, source_file, file_hash, ingested_at, file_day,
                unnest(json_extract(document, '$.programme.reunions[*]')) AS meeting,
                generate_subscripts(json_extract(document, '$.programme.reunions[*]'), 1)
                    AS meeting_place
            FROM {{raw_documents}}
            WHERE subject = 'course'
        )
    )
)
