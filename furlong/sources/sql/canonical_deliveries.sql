-- The good deliveries with their canonical text: a space follows each separator outside a string.
SELECT
    *,
    regexp_replace(
        json_normalize(
            json_merge_patch(try_cast(content AS JSON), '{"cached": null, "timestampApi": null}')
        ) || ',',
        '((?:"(?:[^"\\]|\\.)*"|[^",:])*[,:])', '\1 ', 'g'
    )[:-3] AS canonical
FROM {{judged_deliveries}}
WHERE reason IS NULL
