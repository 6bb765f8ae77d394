-- The current runners with their horse ids and outcomes.
WITH staged AS {{current_runners}} SELECT * FROM {{with_horse_ids}}
