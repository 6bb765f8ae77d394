WITH numbered AS (
    SELECT DISTINCT
        file_day,
        try_cast(regexp_extract(reunion_num_officiel, '^[+-]?[0-9]+$') AS INT) AS meeting_num,
        try_cast(regexp_extract(course_num_ordre, '^[+-]?[0-9]+$') AS INT) AS race_num
    FROM {{race_texts}}
),
wanted AS (
    SELECT
        *,
        format('{}/R{}/C{}/participants', strftime(file_day, '%d%m%Y'), meeting_num, race_num)
            AS url_path,
        format('{}_participant_r{}_c{}.json', strftime(file_day, '%Y%m%d'), meeting_num, race_num)
            AS file_name
    FROM numbered
    WHERE file_day IS NOT NULL AND meeting_num IS NOT NULL AND race_num IS NOT NULL
)
SELECT
    *,
    file_name IN (SELECT lower(split_part(source_file, '/', -1)) FROM raw_participant) AS is_loaded
FROM wanted
