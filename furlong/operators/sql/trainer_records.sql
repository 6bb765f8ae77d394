-- The trainer aggregate for `fact` and `races`.
SELECT person AS entraineur, * EXCLUDE (role_name, person)
FROM {{person_records}} WHERE role_name = 'trainer'
