WITH fact AS {{participation_fact}}, races AS {{archived_races}} SELECT * FROM {{driver_records}}
