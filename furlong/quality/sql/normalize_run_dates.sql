WITH parsed AS (
    SELECT
        request_id,
        if(
            regexp_full_match(requested_day, '[0-9]{4}[1-9][0-9]{3}'),
            try_strptime(requested_day, '%d%m%Y'),
            NULL
        ) AS asked,
        coalesce(asked, requested_at AT TIME ZONE 'UTC') AS resolved
    FROM run_requests
)
SELECT
    request_id, strftime(resolved, '%d%m%Y') AS ddmmyyyy, strftime(resolved, '%Y%m%d') AS yyyymmdd,
    asked IS NOT NULL AS is_valid
FROM parsed
