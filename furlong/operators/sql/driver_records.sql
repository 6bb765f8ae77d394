-- The driver aggregate for `fact` and `races`.
SELECT person AS driver, * EXCLUDE (role_name, person, nb_chevaux_distincts)
FROM {{person_records}} WHERE role_name = 'driver'
