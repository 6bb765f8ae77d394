WITH race_misfits AS (WITH texts AS {{race_texts}} SELECT * FROM {{misfit_values}}),
texts AS {{runner_texts}},
odds AS (
    SELECT
        source_file, element_num,
        unnest(['participant_cote_directe', 'participant_cote_reference']) AS column_name,
        unnest([participant_cote_directe, participant_cote_reference]) AS value
    FROM texts
)
SELECT
    'raw_course' AS table_name, source_file, element_num, column_name, 'misfit' AS problem,
    value AS bad_value
FROM race_misfits
UNION ALL
SELECT 'raw_participant', source_file, element_num, column_name, 'misfit', value
FROM {{misfit_values}}
UNION ALL
SELECT
    'raw_participant', source_file, element_num, column_name, 'overflow',
    regexp_replace(value, '\.0$', '')
FROM odds WHERE abs(try_cast(value AS DECIMAL(38, 10))) >= 9999.95
