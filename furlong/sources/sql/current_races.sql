-- The last loaded version of each archived race.
SELECT * FROM race_archive
QUALIFY row_number() OVER (PARTITION BY course_id_naturel ORDER BY loaded_at DESC, row_id DESC) = 1
