WITH spellings AS (
    SELECT
        unnest(['driver', 'trainer', 'owner']) AS role_name,
        unnest([participant_driver, participant_entraineur, participant_proprietaire]) AS spelling
    FROM {{current_runners}}
),
counted AS (
    SELECT
        role_name, spelling, regexp_replace(plain, '[[:space:].''-]', '', 'g') AS match_key,
        count(*) AS runners
    FROM spellings JOIN {{normalized_names}} USING (spelling)
    GROUP BY ALL
)
SELECT
    *,
    first_value(spelling) OVER (PARTITION BY role_name, match_key ORDER BY runners DESC, spelling)
        AS preferred
FROM counted
WHERE match_key <> ''
QUALIFY count(*) OVER (PARTITION BY role_name, match_key) > 1
