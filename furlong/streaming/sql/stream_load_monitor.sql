SELECT
    log_name AS table_name,
    to_timestamp(floor(epoch(fetched_at) / 900) * 900) AS interval_start,
    count(*) AS deliveries,
    coalesce(sum(octet_length(file_bytes)), 0)::BIGINT AS total_bytes,
    count(reason) AS failed,
    count(*) FILTER (
        (fetched_at AT TIME ZONE 'UTC') - INTERVAL 48 HOURS
        >= try_strptime(regexp_extract(lower(name), '^([0-9]{8})_' || subject, 1), '%Y%m%d')
    ) AS late
FROM {{judged_deliveries}}
GROUP BY ALL
