-- The current races with their start instant and race date.
WITH staged AS {{current_races}} SELECT * FROM {{with_race_dates}}
