-- The entries that ran.
SELECT * FROM {{entries}} WHERE is_start
