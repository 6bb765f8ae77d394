SELECT * EXCLUDE (model_run) FROM {{aligned_values}} WHERE model_run = 'run_04'
