-- Each element of each runner list.
SELECT
    id, source_file, file_hash, ingested_at, file_day,
    unnest(json_extract(document, '$.participants[*]')) AS element,
    generate_subscripts(json_extract(document, '$.participants[*]'), 1)::INT AS element_num
FROM {{raw_documents}}
WHERE subject = 'participant'
