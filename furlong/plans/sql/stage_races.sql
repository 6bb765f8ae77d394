SELECT * EXCLUDE (file_day, element_num) FROM {{fitting_races}}
