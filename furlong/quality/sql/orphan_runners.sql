SELECT
    participant_course_id_naturel, course_id_naturel, course_date, source_file,
    EXISTS (
        SELECT 1 FROM {{current_races}} AS race
        WHERE race.date_str = strftime(runner.course_date, '%Y%m%d')
            AND race.reunion_num_officiel = runner.reunion_num
    ) AS meeting_known
FROM {{current_runners}} AS runner ANTI JOIN race_archive USING (course_id_naturel)
